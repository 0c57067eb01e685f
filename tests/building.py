"""Builders for small test input tables. All rows are synthetic, and the malformed ones are intentional."""

import contextlib
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfrank import limits
from shelfrank.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")

# Low enough that a few hundred rows exercise the code paths for hot keys and large catalogues.
TINY_LIMITS = {
    limits.GROUP_ROWS.setting: 25,
    limits.LITERAL_VALUES.setting: 3,
    limits.SHARD_RATINGS.setting: 60,
    limits.TILE_PAIRS.setting: 400,
    limits.PARTITION_BOOKS.setting: 30,
    limits.TILE_CELLS.setting: 6_000,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

USER_IDS = [-(2**63), -7, 0, *range(10, 55), 2**40, 2**63 - 1]
BOOK_IDS = [-3, 0, *range(100, 155), 2**53 + 1, 2**53 + 2]

TITLES = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}",
    "The Of And",
    "THE SILENT RIVER",
    "\N{EM SPACE}silent river\n",
    'A "quoted", back\\slashed\r\ntitle\\',
    "cafe\N{COMBINING ACUTE ACCENT} noir x 42",
    "Тихая река \N{BOOKS}",
    "river river river of stone",
]
TAG_NAMES = [
    None,
    "",
    " padded ",
    "Fantasy",
    "fantasy",
    "sci-fi",
    "the",
    "to_read",
    "книги",
    "stone-river",
    "x",
]

MALFORMED_FILES = {
    "plain": [
        "user_id,book_id,rating,date_added",
        "1,2,3.5,2024-02-29 23:59:59",
        "1,2,3.5,2024-02-29 23:59:59",
        ' 007 ," -8 ",-1,',
        ",,,",
        "",
        None,
        "9223372036854775807,-9223372036854775808,99,2024-09-29 02:30:00",
        "9223372036854775808,2,3,",
        "+1,2,3,",
        "1,2,1e1,",
        "1,2,.5,",
        "1,2,NaN,",
        "1\t,2,3,",
        "1,2,3,2023-02-29 00:00:00",
        "1,2,3,2023-01-01 24:00:00",
        "1,2,3,2023-01-01 23:59:60",
        "1,2,3,2023-1-01 00:00:00",
        "1,2,3",
        "1,2,3,,",
        '"1,2,3,',
        '"1"x,2,3,',
        '1"1,2,3,',
        ' "1",2,3,',
        "user_id,book_id,rating,date_added",
    ],
    "reordered": [
        'note,"book_id",user_id,user_id',
        '"a, ""b""",5,6,x',
        '"' + 'word"", ' * 20_000 + '",5,6,7',
    ],
    "upper_case": ["USER_ID,book_id", "1,2"],
    "null_header": [None, "1,2"],
    "open_header": ['user_id,book_id,"rating', "1,2,3"],
    "header_only": ["user_id,book_id"],
}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted trailing columns are null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in SCHEMAS[name].types.items()
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_ratings_df(spark: SparkSession, triples) -> DataFrame:
    """Build a ratings DataFrame from (user_id, book_id, rating) tuples, assigning ``seq`` in input order."""
    return table(
        spark, "ratings", [(seq, *triple) for seq, triple in enumerate(triples)]
    )


def write_tables(folder: Path, **tables) -> str:
    """Write each table to a Parquet file in ``folder`` and return the dataset path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            folder / f"{name}.parquet",
            write_statistics=False,
        )
    return str(folder)


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_edge_case_tables(folder: Path) -> str:
    """Write all input tables with nulls, duplicates, extreme IDs, unusual text, and skewed user, book and join keys."""
    rng = random.Random(5)
    ratings = _random_ratings(rng, range(0, 2700, 3))
    external_ids = [None, *[1] * 14, *range(2, 30)]
    return write_tables(
        folder,
        ratings=ratings,
        new_ratings=_random_ratings(rng, range(2401, 3000, 3))
        + rng.sample(ratings, 30)
        + [(5000, 99, 999, 5.0)],
        rating_lines=[
            (name, 2 * n + 3, line)
            for name, lines in MALFORMED_FILES.items()
            for n, line in enumerate(lines)
        ],
        books=[
            (
                book_id,
                external_id,
                "Twin" if external_id == 1 else rng.choice(TITLES),
                None,
                1999,
                _random_text(rng),
            )
            for book_id in [*BOOK_IDS[3:], 900, 901]
            for external_id in [rng.choice(external_ids)]
        ],
        tags=[(n, rng.randrange(16), rng.choice(TAG_NAMES)) for n in range(30)],
        book_tags=[
            (
                7 * n,
                rng.choice([None, *[2] * 14, *range(1, 28), 99]),
                rng.choice([None, *range(18)]),
            )
            for n in rng.sample(range(1000), 220)
        ],
        stop_words=[(word,) for word in ("the", "of", "and", "to", "in")],
        model_lists=_random_lists(rng),
        documents=[(n - 2, _random_text(rng)) for n in range(25)],
        embeddings=list(
            enumerate(
                [
                    None,
                    [],
                    [0.0, 0.0],
                    [3.0, -4.0],
                    [1.0, None],
                    [NAN],
                    [INF, 1.0],
                    [1e-20],
                ]
            )
        ),
    )


def _random_ratings(rng: random.Random, seqs: range) -> list[tuple]:
    ratings = [
        None,
        NAN,
        0.0,
        -1.0,
        5.5,
        INF,
        1.5,
        4.5,
        *[1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0] * 8,
    ]
    start_date = datetime(2024, 3, 1, tzinfo=UTC)
    dates = [
        None,
        None,
        *(
            start_date + timedelta(hours=7 * n, microseconds=-(n % 2))
            for n in range(40)
        ),
    ]
    user_ids, book_ids = (
        [None, *ids, *[ids[5]] * (len(ids) // 2)] for ids in (USER_IDS, BOOK_IDS)
    )
    rows = [
        (
            seq,
            rng.choice(user_ids),
            rng.choice(book_ids),
            rng.choice(ratings),
            rng.choice(dates),
        )
        for seq in seqs
    ]
    sparse_user_ratings = [
        (60, 100, 5.0),
        (61, 700, 4.0),
        (61, 101, 4.0),
        (62, 102, 2.0),
        (62, 701, 5.0),
    ]
    return (
        rows
        + rows[::20]
        + [rows[3]] * 40
        + [(seqs[-1] + 3 * n, *row) for n, row in enumerate(sparse_user_ratings, 1)]
    )


def _random_lists(rng: random.Random) -> list[tuple]:
    rows = [
        (user_id, model, position, rng.choice([*BOOK_IDS, 900, 999]))
        for user_id in [*USER_IDS[::2], 60, 77]
        for model in rng.sample(
            ["chart", "shelf", "friends", "editor", "Chart", ""], rng.randrange(1, 5)
        )
        for position in rng.sample(range(-5, 200), rng.choice([1, 4, 6, 45]))
    ]
    return rows + rows[::9]


def _random_text(rng: random.Random) -> str | None:
    fragments = rng.choices(
        [text for text in TITLES + TAG_NAMES if text is not None], k=rng.randrange(30)
    )
    return ". ".join(fragments) or None
