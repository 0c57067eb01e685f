"""Evaluate recommendation lists and predicted ratings against held-out ratings.

Ranking metrics depend only on hits, so a single join reduces the lists to their hits and the metrics are
computed from those. Users with no relevant books are excluded; users with no hits score 0.
``map`` divides by the number of hits rather than the number of relevant books, so it differs from MLlib's metric.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shelfrank.functions.numeric import as_column, rank_discount, round_half_even
from shelfrank.functions.vectors import array_sum
from shelfrank.operators.activity import activity_distribution, assign_user_segments
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.distributions import percentile
from shelfrank.operators.lists import LIST_KEYS, get_model_names
from shelfrank.operators.ordering import build_dense_index
from shelfrank.operators.partitioning import each_of
from shelfrank.sources.scratch import materialize

RANKING_METRICS = ("precision", "recall", "ndcg", "map")
CUTOFFS = (5, 10)


def compute_user_metrics(
    recommendations: DataFrame,
    relevant: DataFrame,
    models: DataFrame,
    ks: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute the ranking metrics per model and cutoff for every user with relevant books."""
    user_grid = _cross_join_models(_count_relevant(relevant), models).withColumn(
        "k", explode(lit(list(ks)))
    )
    return (
        user_grid.join(
            _compute_hit_metrics(recommendations, relevant, ks),
            [*LIST_KEYS, "k"],
            "left",
        )
        .select(*LIST_KEYS, "k", "n_relevant", "n_hits", *RANKING_METRICS)
        .fillna(0, ["n_hits", *RANKING_METRICS])
    )


def compute_mean_metrics(
    recommendations: DataFrame,
    relevant: DataFrame,
    models: DataFrame,
    ks: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute the means of ``compute_user_metrics`` per model and cutoff; null if no user has a relevant book."""
    metric_sums = (
        _compute_hit_metrics(recommendations, relevant, ks)
        .groupBy("model_name", "k")
        .agg(*(F.sum(m).alias(m) for m in RANKING_METRICS))
    )
    return (
        models.withColumn("k", explode(lit(list(ks))))
        .withColumn("n_users", relevant.agg(count_distinct("user_id")).scalar())
        .join(metric_sums, ["model_name", "k"], "left")
        .withColumns({metric: _average_per_user(metric) for metric in RANKING_METRICS})
    )


def build_comparison_table(
    metrics: DataFrame, ks: Sequence[int] = CUTOFFS, decimals: int = 4
) -> DataFrame:
    """Pivot ``compute_mean_metrics`` output to one row per model, with rounded columns such as ``recall_at_5``."""
    metric_cols = (
        round_half_even(F.max(when(col("k") == k, col(metric))), decimals).alias(
            f"{metric}_at_{k}"
        )
        for k in ks
        for metric in RANKING_METRICS
    )
    return (
        metrics.filter(col("n_users") > 0)
        .groupBy("model_name", "n_users")
        .agg(*metric_cols)
    )


def compute_segment_metrics(
    recommendations: DataFrame, relevant: DataFrame, train: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision and recall at ``k`` and the users served, per model and segment (new, cold, active)."""
    user_segments = materialize(assign_user_segments(_count_relevant(relevant), train))
    segment_totals = materialize(
        count_hits(recommendations, relevant, k)
        .join(user_segments, "user_id", "left")
        .groupBy("model_name", "segment")
        .agg(
            count("*").alias("n_served"),
            (F.sum("n_hits") / k).alias("precision"),
            F.sum(col("n_hits") / col("n_relevant")).alias("recall"),
        )
    )
    segment_sizes = user_segments.groupBy("segment").agg(count("*").alias("n_users"))
    return (
        _cross_join_models(segment_sizes, get_model_names(segment_totals))
        .join(segment_totals, ["model_name", "segment"], "left")
        .fillna(0, "n_served")
        .withColumns(
            {metric: _average_per_user(metric) for metric in ("precision", "recall")}
        )
    )


def count_hits(recommendations: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Return ``n_hits`` in the top ``k`` of each list, including lists with no hits."""
    return (
        recommendations.filter(col("rank") <= k)
        .join(relevant.withColumn("hit", lit(True)), PAIR_KEYS, "left")
        .groupBy(*LIST_KEYS)
        .agg(count("hit").alias("n_hits"))
    )


def compute_catalogue_exposure(
    recommendations: DataFrame,
    ratings: DataFrame,
    books: DataFrame,
    tail_pct: int = 25,
    head_pct: int = 75,
) -> DataFrame:
    """Compute each model's catalogue coverage and the popularity of the books it recommends."""
    popularity_thresholds = activity_distribution(ratings, ["book"]).agg(
        struct(
            percentile("n_ratings", tail_pct).alias("tail"),
            percentile("n_ratings", head_pct).alias("head"),
        )
    )

    def mean_over_entries(value: Column) -> Column:
        return F.sum(value.cast("double") * col("n_entries")) / F.sum("n_entries")

    return (
        recommendations.groupBy("model_name", "book_id")
        .agg(count("*").alias("n_entries"))
        .join(
            ratings.groupBy("book_id").agg(count("*").alias("n_ratings")),
            "book_id",
            "left",
        )
        .fillna(0, "n_ratings")
        .join(books.select("book_id", lit(True).alias("catalogued")), "book_id", "left")
        .withColumn("cuts", popularity_thresholds.scalar())
        .groupBy("model_name")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            count("*").alias("n_books"),
            count("catalogued").alias("coverage"),
            mean_over_entries(col("n_ratings")).alias("mean_popularity"),
            mean_over_entries(col("n_ratings") < col("cuts.tail")).alias("tail_share"),
            mean_over_entries(col("n_ratings") >= col("cuts.head")).alias("head_share"),
        )
        .withColumn("coverage", try_divide("coverage", books.agg(count("*")).scalar()))
    )


def rmse(prediction: Column | str = "prediction", actual: str = "rating") -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring null predictions."""
    return sqrt(avg(F.pow(as_column(prediction) - col(actual), 2)))


def _count_relevant(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))


def _compute_hit_metrics(
    recommendations: DataFrame, relevant: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Compute ``n_hits`` and the ranking metrics for each list and cutoff with at least one hit."""
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, max(ks) + 1)))
    )
    ideal_dcg = element_at(ideal_dcgs, least("k", "n_relevant").cast("int"))
    precisions = transform("hits", lambda rank, index: (index + 1) / rank)
    n_hits = size("hits").cast("long")
    return (
        recommendations.filter(col("rank") <= max(ks))
        .join(relevant, PAIR_KEYS)
        .groupBy(*LIST_KEYS)
        .agg(sort_array(collect_list("rank")).alias("hits"))
        .join(_count_relevant(relevant), "user_id")
        .withColumn("k", explode(lit(list(ks))))
        .withColumn("hits", F.filter("hits", lambda rank: rank <= col("k")))
        .filter(n_hits > 0)
        .select(
            *LIST_KEYS,
            "k",
            n_hits.alias("n_hits"),
            (n_hits / col("k")).alias("precision"),
            (n_hits / col("n_relevant")).alias("recall"),
            (array_sum(transform("hits", rank_discount)) / ideal_dcg).alias("ndcg"),
            (array_sum(precisions) / n_hits).alias("map"),
        )
    )


def _average_per_user(total_col: str) -> Column:
    return try_divide(coalesce(total_col, lit(0.0)), "n_users")


def _cross_join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Build a report's full grid by repeating each row once per ``model_name``, for any number of models."""
    indexed_models = materialize(build_dense_index(models, "model_name", "model_no"))
    return (
        df.withColumn("model_no", each_of(indexed_models.count()))
        .join(indexed_models, "model_no")
        .drop("model_no")
    )
