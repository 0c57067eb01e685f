"""Distribution of ratings across users and books: long tail, cold start and popularity bias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.numeric import density, percent
from shelfrank.operators.distributions import compute_histograms, percentile
from shelfrank.sources.literals import create_literal_df

ENTITIES = ("user", "book")

# A user or book is cold-start if its rating count is at most this fraction of the median.
COLD_START_FRACTION = 0.25


def rating_counts(ratings: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Count the rows (``n_ratings``) per ``entity`` and non-null ``id`` in a single scan."""
    entity_keys = [
        struct(lit(name).alias("entity"), col(f"{name}_id").alias("id"))
        for name in entities
    ]
    return (
        ratings.select(inline(array(*entity_keys)))
        .filter(col("id").isNotNull())
        .groupBy("entity", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def activity_distribution(
    ratings: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Count the ids (``n_ids``) per entity and ``n_ratings`` value, with cumulative counts for ``percentile``.

    N ratings produce fewer than sqrt(2N) distinct counts, which is under 1.5 million for a
    trillion ratings, so window functions over this table are safe.
    """
    entity_window = Window.partitionBy("entity")
    return (
        rating_counts(ratings, entities)
        .groupBy("entity", "n_ratings")
        .agg(F.count("*").alias("n_ids"))
        .withColumn("up_to", F.sum("n_ids").over(entity_window.orderBy("n_ratings")))
        .withColumn("up_to_total", F.sum("n_ids").over(entity_window))
    )


def activity_histogram(ratings: DataFrame, entity: str, n_bins: int = 50) -> DataFrame:
    """Compute a histogram of ratings per 'user' or 'book', with bin counts in ``n_users`` or ``n_books``."""
    distribution = activity_distribution(ratings, [entity]).selectExpr(
        "entity as feature", "n_ratings as value", "n_ids"
    )
    return (
        compute_histograms(distribution, n_bins)
        .drop("feature")
        .withColumnRenamed("n_ids", f"n_{entity}s")
    )


def summarize_activity(ratings: DataFrame) -> DataFrame:
    """Return the number of ids and the mean, median, min and max rating count, for users and for books."""
    stats = (
        activity_distribution(ratings)
        .groupBy("entity")
        .agg(
            F.sum("n_ids").alias("n_ids"),
            (_count_ratings_where() / F.sum("n_ids")).alias("mean_count"),
            percentile("n_ratings", 50).alias("median_count"),
            F.min("n_ratings").alias("min_count"),
            F.max("n_ratings").alias("max_count"),
        )
    )
    all_entities = create_literal_df(
        ratings.sparkSession, zip(ENTITIES), "entity string"
    )
    return all_entities.join(stats, "entity", "left").fillna(0, "n_ids")


def approximate_percentiles(
    ratings: DataFrame,
    pcts: Sequence[int] = (10, 25, 50, 75, 90, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate rating count percentiles with a mergeable sketch; relative rank error is at most ``1 / accuracy``."""
    estimates = percentile_approx("n_ratings", [pct / 100 for pct in pcts], accuracy)
    return (
        rating_counts(ratings)
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_ids"),
            lit(list(pcts)).alias("pct"),
            estimates.alias("n_ratings"),
        )
        .select("entity", "n_ids", inline(arrays_zip("pct", "n_ratings")))
        .select("entity", "pct", "n_ids", "n_ratings")
    )


def popularity_bands(
    ratings: DataFrame, bands: Sequence[tuple[int, int]] = ((25, 75),)
) -> DataFrame:
    """For each (low, high) percentile pair, count books in four popularity bands and compute the long tail's share."""
    band_structs = [
        struct(lit(low).alias("low_pct"), lit(high).alias("high_pct"))
        for low, high in bands
    ]
    band_window = Window.partitionBy("entity", "low_pct", "high_pct")
    cutoff_pcts = {"low": col("low_pct"), "median": 50, "high": col("high_pct")}
    count, low, median, high = (col(name) for name in ("n_ratings", *cutoff_pcts))
    return (
        activity_distribution(ratings, ["book"])
        .select("*", inline(array(*band_structs)))
        .withColumns(
            {
                name: percentile("n_ratings", pct, band_window)
                for name, pct in cutoff_pcts.items()
            }
        )
        .groupBy("low_pct", "high_pct")
        .agg(
            *(floor(F.max(name)).alias(f"{name}_threshold") for name in cutoff_pcts),
            _count_ids_where(count >= high).alias("n_very_popular"),
            _count_ids_where((count >= median) & (count < high)).alias("n_popular"),
            _count_ids_where((count >= low) & (count < median)).alias("n_medium"),
            _count_ids_where(count < low).alias("n_tail"),
            percent(_count_ids_where(count < low), F.sum("n_ids")).alias(
                "tail_books_pct"
            ),
            percent(_count_ratings_where(count < low), _count_ratings_where()).alias(
                "tail_ratings_pct"
            ),
        )
    )


def cold_start_stats(
    ratings: DataFrame,
    bias_pcts: Sequence[int] = (90,),
    cold_fraction: float = COLD_START_FRACTION,
) -> DataFrame:
    """Compute cold-start user and book counts, sparsity, and the rating share of books above each percentile."""
    n_popular = greatest(
        lit(1), floor(col("up_to_total") * (1 - col("bias_pct") / 100))
    )
    remaining_slots = col("n_popular") - (col("up_to_total") - col("up_to"))
    distribution = (
        activity_distribution(ratings)
        .withColumn("median", percentile("n_ratings", 50, Window.partitionBy("entity")))
        .withColumn("threshold", _cold_threshold(col("median"), cold_fraction))
        .withColumn("bias_pct", explode(lit(list(bias_pcts))))
        .withColumn("n_popular", n_popular)
        .withColumn("popular_ids", least("n_ids", remaining_slots))
    )
    is_user, is_book = (col("entity") == name for name in ENTITIES)
    is_popular = is_book & (col("popular_ids") > 0)
    popular_ratings = F.sum(when(is_popular, col("popular_ids") * col("n_ratings")))
    return (
        distribution.groupBy("bias_pct")
        .agg(
            *_cold_start_aggregates("user"),
            *_cold_start_aggregates("book"),
            F.max(when(is_book, col("n_popular"))).alias("n_popular_books"),
            F.min(when(is_popular, col("n_ratings"))).alias("popularity_threshold"),
            percent(popular_ratings, _count_ratings_where(is_book)).alias(
                "popularity_bias_pct"
            ),
            _count_ids_where(is_user).alias("n_users"),
            _count_ids_where(is_book).alias("n_books"),
        )
        .filter("n_users > 0 and n_books > 0")
        .withColumn(
            "sparsity",
            1 - density(ratings.agg(F.count("*")).scalar(), "n_users", "n_books"),
        )
        .drop("n_users", "n_books")
    )


def assign_user_segments(
    users: DataFrame, train: DataFrame, cold_fraction: float = COLD_START_FRACTION
) -> DataFrame:
    """Add each user's ``segment``: 'new' with no training ratings, 'cold' with few, otherwise 'active'."""
    threshold = activity_distribution(train, ["user"]).agg(
        _cold_threshold(percentile("n_ratings", 50), cold_fraction)
    )
    segment = (
        when(col("n_train").isNull(), "new")
        .when(col("n_train") <= threshold.scalar(), "cold")
        .otherwise("active")
    )
    counts = train.groupBy("user_id").agg(F.count("*").alias("n_train"))
    return users.join(counts, "user_id", "left").select(
        *users.columns, segment.alias("segment")
    )


def find_cold_start_books(
    books: DataFrame, ratings: DataFrame, cold_fraction: float = COLD_START_FRACTION
) -> DataFrame:
    """Return the ``book_id`` of catalogue books with no ratings, or few relative to the median of all rated books."""
    threshold = activity_distribution(ratings, ["book"]).agg(
        _cold_threshold(percentile("n_ratings", 50), cold_fraction)
    )
    warm_books = (
        ratings.groupBy("book_id").count().filter(col("count") > threshold.scalar())
    )
    return books.select("book_id").join(warm_books, "book_id", "left_anti")


def _cold_threshold(median: Column, cold_fraction: float) -> Column:
    return greatest(lit(1), floor(median * cold_fraction))


def _cold_start_aggregates(entity: str) -> list[Column]:
    is_entity = col("entity") == entity
    n_cold = _count_ids_where(is_entity & (col("n_ratings") <= col("threshold")))
    return [
        floor(F.max(when(is_entity, col("median")))).alias(f"{entity}_median"),
        floor(
            try_divide(_count_ratings_where(is_entity), _count_ids_where(is_entity))
        ).alias(f"{entity}_mean"),
        F.max(when(is_entity, col("threshold"))).alias(f"{entity}_threshold"),
        n_cold.alias(f"cold_{entity}s"),
        percent(n_cold, _count_ids_where(is_entity)).alias(f"cold_{entity}s_pct"),
    ]


def _count_ids_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_ids")).otherwise(0))


def _count_ratings_where(condition: Column | bool = True) -> Column:
    return F.sum(when(lit(condition), col("n_ids") * col("n_ratings")).otherwise(0))
