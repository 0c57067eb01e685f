"""Exploratory data analysis queries. Unless noted otherwise, duplicate and invalid rows are included."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import activity, overview
from shelfrank.operators.tags import get_most_used_tags
from shelfrank.plans.report import write_report
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.store import open_store


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, sparsity and rating statistics as a single row."""
    data = Dataset(spark, data_dir)
    return overview.describe_dataset(data.ratings, data.books, data.tags)


def dataset_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density and the distinct counts of users, books and user-book pairs in a single scan."""
    return overview.estimate_size(Dataset(spark, data_dir).ratings)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value."""
    return overview.count_rating_values(Dataset(spark, data_dir).ratings)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of rating counts per user."""
    return activity.activity_histogram(Dataset(spark, data_dir).ratings, "user")


def book_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of rating counts per rated book."""
    return activity.activity_histogram(Dataset(spark, data_dir).ratings, "book")


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, min and max rating count per user and per book."""
    return activity.summarize_activity(Dataset(spark, data_dir).ratings)


def activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the rating count per user and per book."""
    return activity.approximate_percentiles(Dataset(spark, data_dir).ratings)


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most rated books."""
    return overview.most_rated_books(Dataset(spark, data_dir).ratings)


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most used tags."""
    data = Dataset(spark, data_dir)
    return get_most_used_tags(data.book_tags, data.tags)


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity bands and the long-tail share at the 25th/75th and 10th/90th percentile thresholds."""
    return activity.popularity_bands(
        Dataset(spark, data_dir).ratings, [(25, 75), (10, 90)]
    )


def sparsity_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start user and book counts, sparsity, and the share of ratings for the top 10% and 5% of books."""
    return activity.cold_start_stats(Dataset(spark, data_dir).ratings, [90, 95])


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a report of basic, long-tail and cold-start statistics for the train split."""
    return write_report(Dataset(spark, data_dir), open_store(spark, output))
