"""Helpers for adding computed columns to documents while preserving their existing columns."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import weighted_batch_slices
from shelfrank.llm.sieve import Sieve

# Bytes of text per NumPy batch. Intermediate arrays use a few dozen bytes per byte of text.
SLAB_BYTES = 2 * 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(id_column: str, *content: Column | str) -> Column:
    """Build a non-null join key from the id and a content hash, to distinguish different rows that share an id."""
    return struct(col(id_column).alias("id"), xxhash64(*content).alias("digest"))


def attach(rows: DataFrame, key: Column, findings: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` by left-joining ``findings``, a (key, value) table with unique keys. Unmatched rows get null.

    ``findings`` grows with the corpus, so it is never broadcast. This also gives small runs the same plan as large ones.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    findings = findings.toDF(right_key, name).hint("merge")
    return (
        rows.withColumn(left_key, key)
        .join(findings, col(left_key) == col(right_key), "left")
        .drop(left_key, right_key)
    )


def attach_sparse(
    rows: DataFrame, key: Column, findings: DataFrame, name: str
) -> DataFrame:
    """Like ``attach``, for sparse, materialized ``findings``. Scans ``rows`` twice to shuffle only possible matches."""
    may_match = Sieve.of(findings, xxhash64(findings[0])).passes(xxhash64(key))
    return attach(rows.where(may_match), key, findings, name).union(
        rows.where(~may_match).withColumn(name, lit(None))
    )


def text_batch_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Split a text column into row slices of about ``SLAB_BYTES`` each, without splitting any text."""
    return weighted_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLAB_BYTES
    )


def rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about ``n_rows`` rows, preserving order."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffered)
            buffered, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered)


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Columns],
    ddl: str,
    text: str,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns defined by ``ddl``, replacing existing columns with the same names.

    ``compute`` receives a batch of texts and the matching rows of ``extra_columns``. Only these are sent to Python.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(batch: pa.Array) -> pa.Array:
        output_batches = [
            pa.record_batch(dict(compute(*batch[row_slice].flatten())), arrow_schema)
            for row_slice in text_batch_slices(batch.field(0))
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on one of its output columns.
    compute_udf = arrow_udf(process_batch, schema).asNondeterministic()
    inputs = [
        column.alias(f"input_{i}")
        for i, column in enumerate([col(text).cast("string"), *extra_columns])
    ]
    result_column = temp_column_name()
    computed = docs.withColumn(result_column, compute_udf(struct(*inputs)))
    return computed.withColumns(
        {name: col(result_column)[name] for name in schema.names}
    ).drop(result_column)
