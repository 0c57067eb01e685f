"""All-to-all exchange between any number of tiles, with a bound on the number of rows each tile sends.

When every tile has a message for every other, a plain shuffle produces a quadratic number of ever smaller rows.
This module routes messages through a butterfly network instead: tile ids are written in a base of at most
``fan_out``, and each hop resolves one digit of the destination. Messages that share a hop are batched into one
compressed payload (the ``crate`` column). With at most ``fan_out`` tiles, a single hop without batching is enough.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.operators.partitioning import by_tile

_PAYLOAD_SCHEMA = pa.schema([("tile", pa.int32()), ("crate", pa.binary())])


class Relay(NamedTuple):
    """Routes rows with schema ``parcel_ddl`` from the tile in column ``origin`` to the tile in ``destination``."""

    parcel_ddl: str
    schema: pa.Schema
    origin: str
    destination: str
    n_tiles: int
    n_hops: int
    base: int

    @classmethod
    def between(
        cls, origin: str, destination: str, message_ddl: str, n_tiles: int, fan_out: int
    ) -> "Relay":
        """Create a relay with the minimum number of hops for the given ``fan_out``."""
        n_hops = next(n for n in range(1, 64) if fan_out**n >= n_tiles)
        base = next(
            n
            for n in range(math.floor(n_tiles ** (1 / n_hops)), fan_out + 1)
            if n**n_hops >= n_tiles
        )
        schema = to_arrow_schema(StructType.fromDDL(message_ddl))
        return cls(message_ddl, schema, origin, destination, n_tiles, n_hops, base)

    @property
    def ddl(self) -> str:
        """The output schema of ``send``, as a DDL string."""
        return self.parcel_ddl if self.n_hops == 1 else "tile int, crate binary"

    def send(self, messages: pa.Table) -> pa.Table:
        """Prepare one tile's messages for the first hop. Runs inside the origin tile's task."""
        if self.n_hops == 1:
            return messages
        return (
            self._pack(messages, messages[self.origin][0].as_py(), 0)
            if len(messages)
            else _PAYLOAD_SCHEMA.empty_table()
        )

    def deliver(self, sent: DataFrame) -> GroupedData:
        """Route the output of ``send`` through all hops and group it by destination tile."""
        for hop in range(1, self.n_hops):
            sent = by_tile(sent, self.base**self.n_hops).applyInArrow(
                self._forwarder(hop), self.ddl
            )
        return by_tile(
            sent, self.n_tiles, self.destination if self.n_hops == 1 else "tile"
        )

    def receive(self, delivered: pa.Table) -> pa.Table:
        """Deserialize the messages delivered to one tile. Runs inside the receiving tile's task."""
        if self.n_hops == 1:
            return delivered
        tables = (
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in delivered["crate"]
        )
        return pa.concat_tables([self.schema.empty_table(), *tables])

    def _forwarder(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda payloads: self._pack(
            self.receive(payloads), payloads["tile"][0].as_py(), hop
        )

    def _pack(self, messages: pa.Table, tile: int, hop: int) -> pa.Table:
        stride, messages = (
            self.base**hop,
            messages.select(self.schema.names).cast(self.schema).combine_chunks(),
        )
        next_tiles = (
            tile
            + (
                messages[self.destination].to_numpy() // stride % self.base
                - tile // stride % self.base
            )
            * stride
        )
        order = np.argsort(next_tiles, kind="stable")
        next_tiles, group_starts = np.unique(next_tiles[order], return_index=True)
        return pa.table(
            [
                next_tiles,
                [
                    _serialize_messages(messages.take(indices))
                    for indices in np.split(order, group_starts[1:])
                ],
            ],
            schema=_PAYLOAD_SCHEMA,
        )


def _serialize_messages(messages: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, messages.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(messages)
    return sink.getvalue().to_pybytes()
