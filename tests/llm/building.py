"""Builders for small text tables. All test data here is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two  words\n",
    "ÄÖÜ İstanbul ǅ straße\N{NO-BREAK SPACE}x \N{BOOKS} 本 e\N{COMBINING ACUTE ACCENT} \0 \x1c\x85 end",
    "it's a\n\n  <|endoftext|> b <s> ▁ c\N{LINE SEPARATOR} d × . ÷, é. à \n",
]

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "id key shard tie site count lines hits draw size ids position a.b".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``."""
    return create_literal_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' own. Each column's value is its name."""
    return df.withColumns(
        {
            name: lit(name)
            for name in (*COLLIDING_COLUMN_NAMES, *extra_names)
            if name not in df.columns
        }
    )


def random_words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    rows = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr``, which is null-safe."""
    return sorted(rows, key=repr)
