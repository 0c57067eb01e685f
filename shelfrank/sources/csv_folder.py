"""CSV I/O for the four base tables. Each ``<name>.csv`` is a file or a directory of files with headers."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif, struct

from shelfrank.operators.ordering import with_row_numbers
from shelfrank.sources.folders import Folder
from shelfrank.sources.schemas import SCHEMAS, InputError, require_columns

logger = logging.getLogger(__name__)

# Key columns are required. A missing expected column only logs a warning, but leaves the table of little use.
KEY_COLUMNS = {
    "ratings": ["user_id", "book_id"],
    "books": ["book_id"],
    "tags": ["tag_id"],
    "book_tags": ["tag_id"],
}
EXPECTED_COLUMNS = {"ratings": "rating", "tags": "tag_name"}

# Tables whose fields may contain line breaks. Files of all other tables are splittable across tasks.
TEXT_TABLES = ("books", "tags")

# Columns that define row order. If absent from a file, they are generated from line order.
ORDER_COLUMNS = {"ratings": "seq", "tags": "row_no", "book_tags": "link_no"}

# The CSV reader accepts only one spelling of NaN and infinity; a cast also accepts those written by other tools.
READ_TYPE_OVERRIDES = {"double": "string"}

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV that round-trips through ``read_csv_tables``."""
    df.write.options(**CSV_OPTIONS).csv(
        path, quoteAll=True, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )


def read_csv_tables(
    spark: SparkSession,
    path: str,
    rename: Mapping[str, str] | None = None,
    multi_line: Collection[str] = TEXT_TABLES,
    with_ratings: bool = True,
) -> dict[str, DataFrame]:
    """Read the tables with their declared schemas. NaN and empty strings become null; malformed values fail.

    Columns are matched by header after applying ``rename``; extra columns are ignored and missing ones are null.
    The join key between ``book_tags`` and ``books`` is ``book_id``, falling back to ``ext_book_id`` and then to
    their only shared column. That key becomes ``ext_book_id`` in both tables.
    """
    locations = {
        name: Folder(spark, path) / f"{name}.csv"
        for name in KEY_COLUMNS
        if with_ratings or name != "ratings"
    }
    column_maps = {
        name: _resolve_columns(location, name, rename or {})
        for name, location in locations.items()
    }
    join_key = _find_join_key(column_maps["books"], column_maps["book_tags"])
    for name in ("books", "book_tags"):
        column_maps[name]["ext_book_id"] = column_maps[name][join_key]
    raw_dfs = {
        name: _read_raw_table(
            locations[name], name, column_maps[name], name in multi_line
        )
        for name in locations
    }
    return {name: _cast_to_schema(df, name) for name, df in raw_dfs.items()}


def _read_header(location: Folder) -> list[str]:
    return location.spark.read.options(**CSV_OPTIONS).csv(location.path).columns


def _resolve_columns(
    location: Folder, name: str, rename: Mapping[str, str]
) -> dict[str, str]:
    """Map each column name to its CSV header field and validate that the required columns are present."""
    if not location.exists():
        raise InputError(f"Input '{name}' is missing: {location.path}")
    column_map = {rename.get(field, field): field for field in _read_header(location)}
    require_columns(name, column_map, KEY_COLUMNS[name])
    if name in EXPECTED_COLUMNS and EXPECTED_COLUMNS[name] not in column_map:
        logger.warning(
            "Input '%s' has no %s, so all are null; --rename maps a header",
            name,
            EXPECTED_COLUMNS[name],
        )
    return column_map


def _find_join_key(
    book_columns: Collection[str], book_tag_columns: Collection[str]
) -> str:
    shared_columns = [column for column in book_tag_columns if column in book_columns]
    for column in ("book_id", "ext_book_id"):
        if column in shared_columns:
            return column
    if len(shared_columns) != 1:
        raise InputError(
            "Input 'book_tags' lacks a book key: it needs book_id or exactly one column that 'books' has too, "
            f"but shares {', '.join(shared_columns) or 'none'}; --rename maps a header to book_id or ext_book_id"
        )
    return shared_columns[0]


def _read_raw_table(
    location: Folder, name: str, column_map: Mapping[str, str], multi_line: bool
) -> DataFrame:
    declared_columns = {
        column: field
        for column, field in column_map.items()
        if column in SCHEMAS[name].types
    }
    field_types = dict.fromkeys(_read_header(location), "string")
    field_types |= {
        field: SCHEMAS[name].types[column] for column, field in declared_columns.items()
    }
    df = location.spark.read.options(**CSV_OPTIONS).csv(
        location.path,
        schema=", ".join(
            f"`{field}` {READ_TYPE_OVERRIDES.get(dtype, dtype)}"
            for field, dtype in field_types.items()
        ),
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
    )
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    aliased_columns = (
        col(f"`{field}`").alias(column) for column, field in declared_columns.items()
    )
    return df.select(position.alias("_position"), *aliased_columns)


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    order_column = ORDER_COLUMNS.get(name)
    if order_column and order_column not in df.columns:
        df = with_row_numbers(df, ["_position"], order_column)
    typed_columns = (
        _blank_to_null(col(column) if column in df.columns else lit(None), dtype).alias(
            column
        )
        for column, dtype in SCHEMAS[name].types.items()
    )
    return df.select(*typed_columns)


def _blank_to_null(value: Column, dtype: str) -> Column:
    null_values = {"double": float("nan"), "string": ""}
    return (
        nullif(value.cast(dtype), lit(null_values[dtype]))
        if dtype in null_values
        else value.cast(dtype)
    )
