"""Single-scan reports with subtotals that distinguish total rows from null dimension values."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    floor,
    getbit,
    grouping_id,
    lit,
    unix_seconds,
    when,
    year,
)

from shelfrank.functions.numeric import LIKED_RATING
from shelfrank.operators.activity import assign_user_segments
from shelfrank.operators.partitioning import join_lookup


def aggregate_with_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    metrics: Mapping[str, Column],
    sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate ``metrics`` for each grouping set in ``sets``, by default every subset of ``dimensions``.

    A rolled-up dimension is null and has its bit set in ``grouping_id``; the first dimension is the highest bit.
    Every metric is computed from the input rows, so distinct counts are exact in totals too. If the sets include the
    grand total, it is returned even for empty input.
    """
    if sets is None:
        sets = [
            subset
            for size in range(len(dimensions) + 1)
            for subset in combinations(dimensions, size)
        ]
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    grouped = df.groupingSets(
        [list(grouping_set) for grouping_set in sets], *dimensions
    )
    report = grouped.agg(grouping_id().alias("grouping_id"), *agg_exprs)
    if all(sets) or not df.isEmpty():
        return report
    grand_total = df.agg(*agg_exprs).withColumn(
        "grouping_id", lit(2 ** len(dimensions) - 1)
    )
    return report.unionByName(grand_total, allowMissingColumns=True)


def label_totals(
    report: DataFrame,
    dimensions: Sequence[str],
    total_label: str = "all",
    null_label: str = "unknown",
) -> DataFrame:
    """Cast the dimensions from ``aggregate_with_subtotals`` to strings, labelling totals and real nulls differently."""
    labels = {
        name: when(getbit("grouping_id", lit(bit)) == 1, total_label).otherwise(
            col(name).cast("string")
        )
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        report.withColumns(labels)
        .fillna(null_label, list(dimensions))
        .drop("grouping_id")
    )


def build_segment_report(ratings: DataFrame) -> DataFrame:
    """Aggregate current ratings by UTC ``rating_year`` and user activity ``segment``, with all subtotals."""
    segments = assign_user_segments(ratings.select("user_id").distinct(), ratings)
    utc_day = date_from_unix_date(
        floor(unix_seconds("date_added") / (24 * 60 * 60)).cast("int")
    )
    segmented_ratings = join_lookup(ratings, segments, "user_id").withColumn(
        "rating_year", year(utc_day)
    )
    metrics = {
        "n_ratings": count("*"),
        "n_users": count_distinct("user_id"),
        "n_books": count_distinct("book_id"),
        "avg_rating": avg("rating"),
        "high_rating_ratio": avg((col("rating") >= LIKED_RATING).cast("int")),
    }
    dimensions = ["rating_year", "segment"]
    return label_totals(
        aggregate_with_subtotals(segmented_ratings, dimensions, metrics), dimensions
    )
