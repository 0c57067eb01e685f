"""Incrementally maintain user features from the current ratings without reading full histories.

Counts and sums are updated with deltas. A minimum or maximum cannot be, once the rating behind it is replaced. So the
few most extreme values are tracked with their counts, along with the threshold (``bar``) above which that list is
complete. A user is recomputed from the stored ratings only when all the ratings behind such a list have been replaced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shelfrank.operators.ordering import top_k
from shelfrank.plans.derived import liked_delta, power_sum_delta
from shelfrank.plans.ledger import MergeContext

# Distinct values tracked per extreme. All whole- and half-star ratings fit, so only dates can force a recompute.
MAX_TRACKED_VALUES = 10

_EXTREME_KEYS = ["user_id", "figure"]

# Represents both ratings and microsecond timestamps exactly.
_VALUE_TYPE = "decimal(38, 18)"


def update_user_features(update: MergeContext) -> None:
    """Incrementally update ``user_features`` and ``reader_extremes``, the state behind its min and max columns."""
    deltas = update.changes.groupBy("user_id").agg(
        count_if(col("old_rating").isNull()).alias("rating_count"),
        power_sum_delta(1).alias("total"),
        F.sum(liked_delta()).alias("n_high"),
    )
    extremes = update.upsert_hashed(
        "reader_extremes", _EXTREME_KEYS, _update_extremes(update)
    )
    negated_min, max_rating, latest_micros = (
        F.max(when(col("figure") == i, col("kept")[0]["value"])) for i in range(3)
    )
    user_extremes = extremes.groupBy("user_id").agg(
        (-negated_min.cast("double")).alias("min_rating"),
        max_rating.cast("double").alias("max_rating"),
        timestamp_micros(latest_micros.cast("long")).alias("last_rated"),
    )
    means = {
        "avg_rating": expr("double(total) / rating_count"),
        "high_rating_ratio": expr("n_high / rating_count"),
    }
    features = update.added_to_stored("user_features", ["user_id"], deltas).withColumns(
        means
    )
    update.upsert_hashed(
        "user_features", ["user_id"], features.join(user_extremes, "user_id")
    )


def _update_extremes(update: MergeContext) -> DataFrame:
    """Return the top values (``kept``, descending) and their threshold (``bar``) per changed user and statistic."""
    deltas = _values(update.changes).union(
        _values(update.changes, "old_rating", "old_date", -1)
    )
    table = update.table("reader_extremes", _EXTREME_KEYS)
    if not table.exists():
        return _collect_top_values(deltas).withColumnRenamed("cut_at", "bar")

    stored = update.scratch.materialize(
        table.read(matching=update.changes.select("user_id").distinct())
    )
    tracked_deltas = (
        deltas.join(stored, _EXTREME_KEYS, "left")
        .filter("bar is null or value >= bar")
        .select(*deltas.columns)
    )
    merged = _collect_top_values(
        tracked_deltas.union(stored.select(*_EXTREME_KEYS, inline("kept")))
    )
    merged = merged.join(stored.drop("kept"), _EXTREME_KEYS, "full").withColumn(
        "bar", coalesce("cut_at", "bar")
    )
    merged = update.scratch.materialize(merged.select(*stored.columns))
    exhausted = merged.filter("kept is null and bar is not null").select(*_EXTREME_KEYS)
    if exhausted.isEmpty():
        return merged
    recomputed = _collect_top_values(
        _values(update.histories(exhausted.select("user_id").distinct()))
    )
    return merged.join(exhausted, _EXTREME_KEYS, "left_anti").union(
        exhausted.join(recomputed, _EXTREME_KEYS, "left")
    )


def _values(
    ratings: DataFrame,
    rating_col: str = "rating",
    date_col: str = "date_added",
    count_delta: int = 1,
) -> DataFrame:
    """Explode ratings into one row per statistic: min rating (negated, so all are maxima), max rating, latest date."""
    stat_values = array(
        *(
            value.cast(_VALUE_TYPE)
            for value in (-col(rating_col), col(rating_col), unix_micros(date_col))
        )
    )
    return ratings.select(
        "user_id",
        posexplode(stat_values).alias("figure", "value"),
        lit(count_delta).alias("n"),
    ).dropna()


def _collect_top_values(values: DataFrame) -> DataFrame:
    """Collect the top values with a positive count as ``kept``. If truncated, ``cut_at`` is the smallest one kept."""
    value_counts = (
        values.groupBy(*_EXTREME_KEYS, "value")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )
    sorted_values = sort_array(collect_list(struct("value", "n")), asc=False)
    return (
        top_k(value_counts, _EXTREME_KEYS, [desc("value")], MAX_TRACKED_VALUES + 1)
        .groupBy(*_EXTREME_KEYS)
        .agg(
            F.slice(sorted_values, 1, MAX_TRACKED_VALUES).alias("kept"),
            when(
                count("*") > MAX_TRACKED_VALUES,
                get(sorted_values, MAX_TRACKED_VALUES - 1)["value"],
            ).alias("cut_at"),
        )
    )
