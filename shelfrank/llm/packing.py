"""Pack tokenised documents into fixed-length training sequences."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    struct,
    substring,
)

from shelfrank.functions.arrays import ranges
from shelfrank.llm.bin_slack import plan_windows
from shelfrank.llm.rows import text_batch_slices
from shelfrank.llm.tokenizing import Encoder, read_tokenizer_definition
from shelfrank.llm.words import to_binary_array, to_utf8_bytes
from shelfrank.operators.partitioning import broadcast_if_small
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.scratch import materialize

ID_BYTES = 4

_PIECES_DDL = "start bigint, length bigint, doc_tokens bigint, ids binary, task bigint, nth bigint"
_SLOTS_DDL = "length bigint, first_piece bigint, n_pieces bigint, first_position bigint, stride bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    Each document is split into full-length chunks and one remainder. Remainders are bin-packed across the whole corpus
    using minimum bin slack. A remainder may be split once more only if it cannot be placed with at most ``max_slack``
    padding tokens, so only the last sequence can exceed that padding. With ``max_slack=capacity`` no remainder is split.

    Returns one row per chunk: the document id, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ``ids`` as little-endian uint32, and its ``sequence_id`` and ``offset`` in that
    sequence, both contiguous from 0. Null and empty texts produce only the end id. Every row is packed, including
    duplicates and rows with a null id. Chunks of equal length are placed in input order. Each text is tokenised in a
    single task, however long. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_path))
    texts = docs.select(
        col(id_column).alias("id"), col(text).cast("string").alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_PIECES_DDL}"
    # Materialize the chunks so their numbering stays stable if tasks are retried later.
    chunks = materialize(
        texts.mapInArrow(
            partial(_tokenize_and_split, definition, capacity, end_id), schema
        ),
        "zstd",
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    task_counts = materialize(
        chunks.groupBy("length", "task")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    histogram = (
        task_counts.groupBy("length")
        .agg(F.sum("count").alias("n"), count("*").alias("n_tasks"))
        .collect()
    )
    plan = plan_windows({row.length: row.n for row in histogram}, capacity, max_slack)

    # Full chunks hold most of the tokens and need only one count per task, so broadcast the counts to avoid a shuffle.
    is_full = col("length") == capacity
    join_keys = ["length", "task"]
    full_counts = broadcast_if_small(
        task_counts.filter(is_full), max((row.n_tasks for row in histogram), default=0)
    )
    numbered = (
        chunks.filter(is_full)
        .join(full_counts, join_keys)
        .unionByName(chunks.filter(~is_full).join(task_counts, join_keys))
    )
    slot = col("before") + col("nth") - col("first_piece")
    positioned = (
        numbered.join(
            broadcast_if_small(create_literal_df(spark, plan, _SLOTS_DDL), len(plan)),
            "length",
        )
        .filter((slot >= 0) & (slot < col("n_pieces")))
        .withColumn("position", col("first_position") + slot * col("stride"))
    )
    return _split_at_sequence_boundaries(positioned, capacity).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence: padded ``ids``, ``n_tokens`` and chunk ``offsets``.

    The ``offsets`` let a trainer mask attention across documents. Each group has at most ``capacity`` rows.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise and chunk one partition. ``nth`` is a chunk's 0-based index among the partition's chunks of that length."""
    encoder = Encoder(**definition.value)
    n_seen = np.zeros(capacity + 1, np.int64)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_batch_slices(batch["text"])
    ):
        ids, doc_ends = encoder.encode(to_utf8_bytes(docs["text"]))
        ids = np.insert(ids, doc_ends, end_id)
        doc_tokens = np.diff(doc_ends, prepend=0) + 1
        n_chunks = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), n_chunks)
        start = capacity * ranges(np.zeros_like(n_chunks), n_chunks)
        length = np.minimum(capacity, doc_tokens[doc_idx] - start)
        n_new = np.bincount(length, minlength=capacity + 1)
        ordinals = np.empty_like(length)
        ordinals[np.argsort(length, kind="stable")] = ranges(n_seen, n_new)
        n_seen += n_new
        yield pa.record_batch(
            {
                "id": docs["id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": to_binary_array(ids, np.append(0, np.cumsum(length))),
                "task": np.full(len(doc_idx), TaskContext.get().partitionId()),
                "nth": ordinals,
            }
        )


def _split_at_sequence_boundaries(chunks: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting any chunk that spans two sequences."""
    sequence_ids = expr(
        f"sequence(position div {capacity}, (position + length - 1) div {capacity})"
    )
    sequence_start = col("sequence_id") * capacity
    chunk_start = greatest("position", sequence_start)
    length = (
        least(col("position") + col("length"), sequence_start + capacity) - chunk_start
    )
    n_skipped = chunk_start - col("position")
    return chunks.withColumn("sequence_id", explode(sequence_ids)).select(
        "id",
        (col("start") + n_skipped).alias("start"),
        length.alias("length"),
        substring(
            "ids",
            (n_skipped * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )
