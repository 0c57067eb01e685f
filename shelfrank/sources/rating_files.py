"""Parsing of rating files from external feeds, given as rows of ``file_name``, ``line_no`` and ``line_text``.

Spark's CSV reader is unsuitable because every file has its own header, while the reader assumes one schema
and tolerates malformed quoting. Headers are extracted with an aggregation and joined back to the lines, so
a file of any size is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    substring,
    transform,
    trim,
    when,
)

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers avoid a regex stack overflow on very long lines.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

# Per column: the regex that a non-empty value must match and the type it must cast to.
VALUE_FORMATS = {
    "user_id": (r"-?[0-9]+", "bigint"),
    "book_id": (r"-?[0-9]+", "bigint"),
    "rating": (r"-?[0-9]+([.][0-9]+)?", "double"),
    "date_added": (
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
        "timestamp",
    ),
}


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, ``n_columns``, ``usable`` flag and ``<column>_at`` positions.

    Positions are 1-based; 0 means the column is missing from the file.
    """
    return (
        lines_df.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line"),
            min_by("line_text", "line_no").alias("line_text"),
        )
        .withColumn("names", transform(_fields("line_text"), _unquote))
        .select(
            "file_name",
            "header_line",
            array_size("names").alias("n_columns"),
            *(
                array_position("names", name).cast("int").alias(f"{name}_at")
                for name in VALUE_FORMATS
            ),
        )
        .withColumn(
            "usable", expr("coalesce(user_id_at > 0 and book_id_at > 0, false)")
        )
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and, if the status is 'ok', typed values.

    The other statuses are 'bad_file' (no usable header), 'bad_shape' (malformed quoting or wrong field
    count) and 'bad_value'. Empty values are allowed and become null.
    """
    parsed_df = (
        lines_df.join(headers_df, "file_name")
        .filter((col("line_no") > col("header_line")) & (col("line_text") != ""))
        .withColumn("fields", _fields("line_text"))
        .withColumns({f"{name}_text": _extract_field(name) for name in VALUE_FORMATS})
        .withColumns(
            {
                name: _parse_value(col(f"{name}_text"), *rule)
                for name, rule in VALUE_FORMATS.items()
            }
        )
    )
    has_invalid_value = " or ".join(
        f"({name}_text != '' and {name} is null)" for name in VALUE_FORMATS
    )
    status = (
        when(~col("usable"), "bad_file")
        .when(~array_size("fields").eqNullSafe(col("n_columns")), "bad_shape")
        .when(expr(has_invalid_value), "bad_value")
        .otherwise("ok")
    )
    value_columns = (
        when(col("status") == "ok", col(name)).alias(name) for name in VALUE_FORMATS
    )
    return parsed_df.withColumn("status", status).select(
        "file_name", "line_no", "status", *value_columns, "line_text"
    )


def _fields(line_column: str) -> Column:
    """Split a CSV record into fields without unquoting them. Return null if the quoting is malformed."""
    terminated_line = concat(line_column, lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{CSV_FIELD_PATTERN}),)*+\z")
    return when(
        is_well_formed,
        regexp_extract_all(terminated_line, lit(f"({CSV_FIELD_PATTERN}),"), 1),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _extract_field(name: str) -> Column:
    return trim(_unquote(get("fields", col(f"{name}_at") - 1)))


def _parse_value(text: Column, pattern: str, dtype: str) -> Column:
    normalized = concat(text, lit("Z")) if dtype == "timestamp" else text
    return when(text.rlike(rf"\A{pattern}\z"), normalized.try_cast(dtype))
