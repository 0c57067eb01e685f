"""Incremental updates of tables derived from the current ratings.

Each update function takes a ``ledger.MergeContext`` and works in both batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    unix_seconds,
    when,
)

from shelfrank.functions.numeric import (
    LIKED_RATING,
    rank_discount,
    safe_divide,
    normalize_rating,
)
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.fusion import Weights, normalize_weights
from shelfrank.operators.lists import LIST_KEYS, get_model_names
from shelfrank.plans.ledger import MergeContext
from shelfrank.sources.literals import create_literal_df

# Store sums as decimals so that subtracting a replaced rating leaves no rounding error.
EXACT_DECIMAL_TYPE = "decimal(30, 15)"

SECONDS_PER_DAY = 24 * 60 * 60

# Smoothing prior: every model starts with this many liked books at the average hit rate, to stabilize early weights.
PRIOR_TRIALS = 200


def power_sum_delta(power: int) -> Column:
    """Return an aggregate expression for the net change in the sum of ``rating ** power``."""
    new, old = (
        coalesce(F.pow(name, power), lit(0)).cast(EXACT_DECIMAL_TYPE)
        for name in ("rating", "old_rating")
    )
    return F.sum(new - old).cast(EXACT_DECIMAL_TYPE)


def liked_delta() -> Column:
    """Return 1 if a change makes a book liked, -1 if it is no longer liked, and 0 otherwise."""
    new, old = (
        when(col(name) >= LIKED_RATING, 1).otherwise(0)
        for name in ("rating", "old_rating")
    )
    return new - old


def update_book_figures(update: MergeContext) -> None:
    """Incrementally update ``book_figures``, the popularity model, from the changed ratings only."""
    deltas = update.changes.groupBy("book_id").agg(
        count_if(col("old_rating").isNull()).alias("n_ratings"),
        power_sum_delta(1).alias("total"),
        power_sum_delta(2).alias("squares"),
    )
    n, total, sum_squares = (
        col(name).cast("double") for name in ("n_ratings", "total", "squares")
    )
    variance = safe_divide(n * sum_squares - total * total, n * (n - 1))
    book_stats = (
        update.added_to_stored("book_figures", ["book_id"], deltas)
        .withColumns(
            {"mean_rating": total / n, "rating_std": sqrt(greatest(variance, lit(0.0)))}
        )
        .withColumn("score", normalize_rating("mean_rating"))
    )
    update.upsert_hashed("book_figures", ["book_id"], book_stats)


def update_daily_figures(update: MergeContext) -> None:
    """Add newly logged, dated ratings to the totals for their UTC day in ``daily_ratings``."""
    day = date_from_unix_date(
        floor(unix_seconds("date_added") / SECONDS_PER_DAY).cast("int")
    )
    deltas = update.changes.groupBy(day.alias("rating_day")).agg(
        count("*").alias("n_ratings"),
        F.sum("rating").alias("total"),
        count_if(col("rating") >= LIKED_RATING).alias("n_high"),
    )
    totals = update.added_to_stored("daily_ratings", ["rating_day"], deltas)
    update.table("daily_ratings", ["rating_day"]).upsert(
        totals.withColumn("avg_rating", expr("total / n_ratings"))
    )


def update_list_metrics(update: MergeContext, heads: DataFrame, k: int) -> None:
    """Incrementally update ``list_metrics``, each model's precision and recall on its top-``k`` lists in ``heads``.

    ``list_hits`` stores the counts per list. A user counts towards a model if they have a list from it and like at
    least one book. When a list's counts change, its new contribution to the model's totals replaces the old one.
    """
    list_deltas = _compute_list_deltas(update.changes, heads).drop("gain")
    list_deltas = update.scratch.materialize(
        list_deltas.toDF(*LIST_KEYS, "more_relevant", "more_hits")
    )
    list_hits = update.added_to_stored(
        "list_hits", LIST_KEYS, list_deltas.toDF(*LIST_KEYS, "n_relevant", "n_hits")
    )
    list_hits = update.upsert_hashed("list_hits", LIST_KEYS, list_hits)

    def get_contributions(n_relevant: Column, n_hits: Column) -> list[Column]:
        return [
            (n_relevant > 0).cast("long"),
            n_hits,
            safe_divide(n_hits, n_relevant).cast(EXACT_DECIMAL_TYPE),
        ]

    new = get_contributions(col("n_relevant"), col("n_hits"))
    old = get_contributions(
        col("n_relevant") - col("more_relevant"), col("n_hits") - col("more_hits")
    )
    metric_deltas = list_hits.join(list_deltas, LIST_KEYS).select(
        "model_name", *(after - before for after, before in zip(new, old))
    )
    metric_deltas = metric_deltas.toDF("model_name", "n_users", "n_hits", "recall_sum")
    if not update.table("list_metrics").exists():
        metric_deltas = metric_deltas.union(
            get_model_names(heads).selectExpr("*", "0", "0", "0")
        )
    totals = update.added_to_stored("list_metrics", ["model_name"], metric_deltas)
    metric_sums = {
        "precision": col("n_hits") / k,
        "recall": col("recall_sum").cast("double"),
    }
    metrics = totals.withColumns(
        {name: try_divide(total, "n_users") for name, total in metric_sums.items()}
    )
    update.table("list_metrics", ["model_name"]).upsert(metrics)


def update_hybrid_weights(
    update: MergeContext, heads: DataFrame, start: Weights
) -> None:
    """Add a ``version`` to ``weight_versions``: each ``start`` weight times the model's hit rate, normalized.

    Each newly liked book is a trial for every model that has a list for that user, and a model that
    recommended it gains the rank discount. The hit rate is the gain per trial, smoothed towards the average
    of all models. It depends only on totals, so the latest weights do not depend on how the input is batched.
    """
    table = update.table("weight_versions", ["version", "model_name"])
    hit_stats = _compute_list_deltas(update.changes, heads).selectExpr(
        "model_name", "n_relevant as n_chances", "n_hits", "gain"
    )
    if table.exists():
        hit_stats = hit_stats.unionByName(
            table.read()
            .filter(f"version = {table.last_step()}")
            .select(*hit_stats.columns)
        )
    totals = hit_stats.groupBy("model_name").agg(
        *(F.sum(name).alias(name) for name in hit_stats.columns[1:])
    )
    initial_weights = create_literal_df(
        update.store.spark,
        [(update.step, *entry) for entry in normalize_weights(start).items()],
        "version int, model_name string, weight double",
    )
    version_window = Window.partitionBy("version")
    has_hits = F.sum("n_hits").over(version_window) > 0
    avg_rate = safe_divide(
        F.sum("gain").over(version_window), F.sum("n_chances").over(version_window)
    )
    smoothed_rate = (col("gain") + PRIOR_TRIALS * avg_rate) / (
        col("n_chances") + PRIOR_TRIALS
    )
    table.upsert(
        initial_weights.join(totals, "model_name", "left")
        .fillna(0)
        .withColumn(
            "weight", col("weight") * when(has_hits, smoothed_rate).otherwise(1.0)
        )
        .withColumn(
            "weight", safe_divide("weight", F.sum("weight").over(version_window))
        )
    )


def _compute_list_deltas(changes: DataFrame, heads: DataFrame) -> DataFrame:
    """Compute the change in each list's number of relevant books, number of hits and discounted ``gain``."""
    like_deltas = changes.select(*PAIR_KEYS, liked_delta().alias("flip")).filter(
        col("flip") != 0
    )
    return (
        heads.join(
            like_deltas.groupBy("user_id").agg(F.sum("flip").alias("n_relevant")),
            "user_id",
        )
        .join(like_deltas, PAIR_KEYS, "left")
        .fillna(0, "flip")
        .groupBy(*LIST_KEYS, "n_relevant")
        .agg(
            F.sum("flip").alias("n_hits"),
            F.sum(col("flip") * rank_discount("rank")).alias("gain"),
        )
    )
