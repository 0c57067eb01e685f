"""Exact percentiles and histograms, computed from value frequencies."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, least, lit, when

from shelfrank.functions.numeric import ROUNDING_TOLERANCE, settled
from shelfrank.operators.ordering import with_global_running_totals
from shelfrank.operators.partitioning import each_of


def percentile(
    value_col: str, pct: Column | int, window: WindowSpec | None = None
) -> Column:
    """Return the linearly interpolated percentile, as an aggregate or over ``window``.

    Expects one row per distinct value of ``value_col``, where ``up_to`` is the inclusive cumulative
    count and ``up_to_total`` is the total count. Positions are stored as integer hundredths,
    so a percentile that falls on an observation returns exactly that observation.
    """

    def aggregate_min(column: Column) -> Column:
        return F.min(column) if window is None else F.min(column).over(window)

    position = (col("up_to_total") - 1) * pct
    lower = aggregate_min(when(col("up_to") * 100 > position, col(value_col)))
    upper = aggregate_min(when((col("up_to") - 1) * 100 >= position, col(value_col)))
    return lower + (upper - lower) * aggregate_min(position % 100) / 100


def median(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the exact ``median`` of a column of any cardinality."""
    frequencies = df.filter(col(column).isNotNull()).groupBy(column).count()
    cumulative_counts = with_global_running_totals(
        frequencies, [column], {"up_to": col("count")}
    )
    return cumulative_counts.agg(percentile(column, 50).alias("median"))


def compute_histograms(frequencies: DataFrame, n_bins: int) -> DataFrame:
    """Compute equal-width histograms, including empty bins, from rows of ``feature``, ``value`` and ``n_ids``.

    A feature's bins span its minimum to its maximum, or 0.5 on either side if it is constant.
    Integers are binned exactly. For floating-point values the bin position is rounded first, so that
    numerical error does not move a value on a bin edge into the bin below.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    margin = when(
        max_value - min_value <= ROUNDING_TOLERANCE * F.abs(max_value), 0.5
    ).otherwise(0.0)
    feature_ranges = frequencies.groupBy("feature").agg(
        (min_value - margin).alias("low"),
        (max_value - min_value + 2 * margin).alias("span"),
    )
    position = n_bins * (col("value") - col("low")) / col("span")
    if dict(frequencies.dtypes)["value"] in ("float", "double"):
        position = settled(position)
    bin_counts = (
        frequencies.join(broadcast(feature_ranges), "feature")
        .groupBy("feature", least(floor(position), lit(n_bins - 1)).alias("bin"))
        .agg(F.sum("n_ids").alias("n_ids"))
    )

    def bin_edge(bin_index: Column) -> Column:
        return col("low") + bin_index * col("span") / n_bins

    return (
        feature_ranges.withColumn("bin", each_of(n_bins))
        .join(bin_counts, ["feature", "bin"], "left")
        .select(
            "feature",
            col("bin").cast("int"),
            bin_edge(col("bin")).alias("bin_low"),
            bin_edge(col("bin") + 1).alias("bin_high"),
            coalesce("n_ids", lit(0)).alias("n_ids"),
        )
    )
