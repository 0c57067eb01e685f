"""Remove boilerplate: lines that appear on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.rows import attach_sparse, row_key, temp_column_name
from shelfrank.operators.partitioning import join_lookup
from shelfrank.sources.scratch import ScratchArea, materialize

# Leading and trailing characters that are ignored when comparing lines.
_TRIM_CHARS = " \t\r\f\v"


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, without user info or port; null if it has none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = 0.01,
    min_pages: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop from ``text`` the lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its content. Lines count
    once per page and duplicate pages count as one, so a widely copied article is not mistaken for boilerplate.
    Lines are split on line feeds and compared without surrounding whitespace. Blank lines are kept.

    Adds ``n_lines`` and ``n_dropped``, replacing existing columns with those names. Every row is returned with its other
    columns, regardless of its id. A null text stays null, has no lines and does not count as a page. Rows without a host
    are treated as one site. Lines at exactly ``max_ratio`` are kept. A text containing only boilerplate becomes empty. A
    long text is split in full within one task, and an empty table yields no rows. Only pages that lose a line are
    shuffled.
    """
    site = struct((col(host) if isinstance(host, str) else host).alias("host"))
    content = col(text).cast("string")
    key = row_key(id_column, site, content)
    lines = split(content, "\n")
    with ScratchArea(pages.sparkSession) as scratch:
        digests = scratch.materialize(
            pages.filter(content.isNotNull()).select(
                key.alias("key"),
                site.alias("site"),
                transform(lines, _line_digest).alias("lines"),
            )
        )
        boilerplate = scratch.materialize(
            _find_boilerplate_lines(digests, max_ratio, min_pages)
        )
        exploded_lines = digests.select(
            "key", "site", posexplode("lines").alias("position", "line")
        )
        dropped = exploded_lines.join(boilerplate, ["site", "line"], "left_semi")
        dropped = materialize(
            dropped.groupBy("key").agg(collect_set("position").alias("positions"))
        )

    positions_col = temp_column_name()
    lines_col = temp_column_name()
    annotated = attach_sparse(pages, key, dropped, positions_col).withColumn(
        lines_col, lines
    )
    retained_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), positions_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col(lines_col)[position]), "\n"
    )
    return annotated.withColumns(
        {
            text: when(col(positions_col).isNull(), content).otherwise(cleaned_text),
            "n_lines": coalesce(array_size(lines_col), lit(0)).cast("bigint"),
            "n_dropped": coalesce(array_size(positions_col), lit(0)).cast("bigint"),
        }
    ).drop(positions_col, lines_col)


def _line_digest(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _find_boilerplate_lines(
    digests: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the (site, line) pairs that are boilerplate. All counts are partially aggregated before the shuffle."""
    distinct_pages = digests.select("site", "key.digest", "lines").distinct()
    site_totals = distinct_pages.groupBy("site").agg(count("*").alias("site_pages"))
    non_blank_lines = array_remove(array_distinct("lines"), _line_digest(lit("")))
    lines = distinct_pages.select("site", explode(non_blank_lines).alias("line"))
    frequent_lines = (
        lines.groupBy("site", "line").count().filter(col("count") >= min_pages)
    )
    ratio = col("count") / col("site_pages")
    return (
        join_lookup(frequent_lines, site_totals, "site")
        .filter(ratio > max_ratio)
        .select("site", "line")
    )
