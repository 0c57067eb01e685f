"""Skew-safe ranks, row numbers and running totals that never sort a whole table or a hot key in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from shelfrank.operators.partitioning import Groups, bucket, get_shuffle_partitions
from shelfrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Safe for hot keys. Up to a threshold, Spark limits each group to ``k`` rows on the map side
    (``WindowGroupLimit``); for a larger ``k``, groups are salted and each bucket is limited first.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            *keys, bucket(struct("*"), get_shuffle_partitions(df))
        ).orderBy(*order_by)
        df = (
            df.withColumn("_place", F.row_number().over(salted_window))
            .filter(col("_place") <= k)
            .drop("_place")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def get_top_rows(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows overall, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_running_totals(
    groups: Groups,
    keys: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its group total as ``<name>_total``.

    ``keys`` must include the key that ``groups`` was split on, and ``order_by`` must have no ties within a group.
    """
    totals = _with_window_totals(groups.ordinary, keys, order_by, amounts)
    return (
        totals
        if groups.hot is None
        else totals.unionByName(
            with_range_partitioned_totals(groups.hot, keys, order_by, amounts)
        )
    )


def with_range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the same columns as ``with_running_totals``, for groups of any size.

    Groups are range-partitioned into ordered slices. Each slice is summed independently and then
    offset by the totals of the preceding slices. The slices are materialized because range boundaries
    are sampled, and both reads must see the same ones.
    """
    partitioned = _range_partition(df, keys, order_by)
    slice_keys = [*keys, "_slice"]
    slice_sums = partitioned.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in amounts.items())
    )
    offsets = _with_window_totals(
        slice_sums, keys, ["_slice"], {name: col(f"_{name}") for name in amounts}
    ).select(
        *slice_keys,
        *((col(name) - col(f"_{name}")).alias(f"_{name}") for name in amounts),
        *(f"{name}_total" for name in amounts),
    )
    return (
        _with_window_totals(partitioned, slice_keys, order_by, amounts)
        .drop(*(f"{name}_total" for name in amounts))
        .join(offsets, slice_keys)
        .withColumns({name: col(name) + col(f"_{name}") for name in amounts})
        .drop("_slice", *(f"_{name}" for name in amounts))
    )


def forward_fill(
    groups: Groups,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> Groups:
    """Add ``output_col`` with the last non-null ``value`` among the group's preceding rows, in ascending ``order_by``.

    Hot groups are sliced as in ``with_range_partitioned_totals``, and each slice is seeded with the last non-null
    value from the preceding slices.
    """

    def last_preceding(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(window)

    filled = groups._replace(
        ordinary=groups.ordinary.withColumn(
            output_col, last_preceding(value, keys, order_by)
        )
    )
    if groups.hot is None:
        return filled
    partitioned = _range_partition(groups.hot, keys, order_by)
    slice_keys = [*keys, "_slice"]
    last_in_slice = max_by(value, when(value.isNotNull(), struct(*order_by))).alias(
        "_handed_on"
    )
    carry_over = partitioned.groupBy(*slice_keys).agg(last_in_slice)
    carry_over = carry_over.withColumn(
        "_handed_on", last_preceding(col("_handed_on"), keys, ["_slice"])
    )
    hot = partitioned.withColumn(
        output_col, last_preceding(value, slice_keys, order_by)
    ).join(carry_over, slice_keys)
    return filled._replace(
        hot=hot.withColumn(output_col, coalesce(output_col, "_handed_on")).drop(
            "_slice", "_handed_on"
        )
    )


def with_global_running_totals(
    df: DataFrame, order_by: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the same columns as ``with_running_totals``, treating the whole DataFrame as one group."""
    return with_range_partitioned_totals(
        df.withColumn("_table", lit(0)), ["_table"], order_by, amounts
    ).drop("_table")


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties."""
    numbered = with_global_running_totals(df, order_by, {output_col: lit(1)})
    return numbered.withColumn(output_col, col(output_col) + (start - 1)).drop(
        f"{output_col}_total"
    )


def build_dense_index(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Map the distinct non-null values of a column to zero-based indices in ascending order."""
    return with_row_numbers(
        df.select(column).dropna().distinct(), [column], output_col, start=0
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
        | {
            f"{name}_total": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
    )
