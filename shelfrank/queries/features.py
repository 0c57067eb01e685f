"""Feature engineering queries for users, books and candidate pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.models import ItemBasedModel
from shelfrank.operators import features, tags
from shelfrank.operators.cleaning import (
    PAIR_KEYS,
    current_ratings,
    filter_valid_ratings,
)
from shelfrank.operators.clustering import cluster_books
from shelfrank.operators.scaling import apply_scaler, fit_scaler
from shelfrank.operators.splitting import create_holdout
from shelfrank.operators.tastes import compute_tag_preferences
from shelfrank.plans.feature_tables import write_feature_tables
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import open_store


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and rating statistics for each user."""
    return features.describe_users(current_ratings(Dataset(spark, data_dir).ratings))


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity, rating statistics and tag counts for each rated book."""
    data = Dataset(spark, data_dir)
    return features.describe_books(
        current_ratings(data.ratings), data.books, data.book_tags
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-bin histograms of three user features and three book features."""
    return features.feature_distributions(
        user_features(spark, data_dir), book_features(spark, data_dir)
    )


def book_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag IDs and current tag names of each tagged book, in link order."""
    data = Dataset(spark, data_dir)
    return tags.collect_tag_lists(data.books, data.book_tags, data.tags)


def book_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tag links per book and tag name."""
    data = Dataset(spark, data_dir)
    return tags.build_tag_vectors(data.books, data.book_tags, data.tags)


def user_tag_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 tags, ranked by TF-IDF over the books they liked."""
    data = Dataset(spark, data_dir)
    ratings = materialize(current_ratings(data.ratings).select(*PAIR_KEYS, "rating"))
    return compute_tag_preferences(
        ratings, materialize(book_tag_vectors(spark, data_dir)), data.books.count()
    )


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rated books into 10 clusters by their tag vectors."""
    rated_books = (
        filter_valid_ratings(Dataset(spark, data_dir).ratings)
        .select("book_id")
        .distinct()
    )
    return cluster_books(rated_books, book_tag_vectors(spark, data_dir))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input candidate's similarity to the user's train history, plus that history's size and recency."""
    data = Dataset(spark, data_dir)
    train = create_holdout(data.ratings, keep=["date_added"]).train
    candidates = data.model_lists.select(*PAIR_KEYS).distinct()
    return features.describe_pairs(
        ItemBasedModel.fit(train).similarity_to_history(candidates, train), train
    )


def scaler_fit_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a scaler on historical user features, then return z-scores for the users in the new batch."""
    data = Dataset(spark, data_dir)
    feature_cols = ["avg_rating", "rating_count", "rating_std", "high_rating_ratio"]
    history_df, batch_df = (
        features.describe_users(current_ratings(df))
        for df in (data.ratings, data.new_ratings)
    )
    scaler = open_store(spark, output).write(
        "user_scaler", fit_scaler(history_df, feature_cols)
    )
    return apply_scaler(batch_df, scaler).select(
        "user_id", *(col(name).alias(f"{name}_z") for name in feature_cols)
    )


def feature_tables_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scaled feature tables and return them in long format, with one row per entity, ID and feature."""
    data = Dataset(spark, data_dir)
    ratings = materialize(current_ratings(data.ratings).select(*PAIR_KEYS, "rating"))
    users, books = write_feature_tables(ratings, data, open_store(spark, output))

    def unpivot(entity: str, df: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
        id_cols = [lit(entity).alias("entity"), col(f"{entity}_id").alias("id")]
        return df.unpivot(id_cols, list(feature_cols), "feature", "value")

    return unpivot("user", users, features.USER_FEATURES).unionByName(
        unpivot("book", books, features.BOOK_FEATURES)
    )
