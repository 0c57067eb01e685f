"""Queries that ingest, clean, split and index ratings."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.numeric import normalize_rating
from shelfrank.operators import cleaning, matrix, splitting
from shelfrank.plans.ledger import (
    CURRENT_RATINGS_TABLE,
    upsert_ratings,
    label_merge_outcomes,
    get_or_assign_batch_step,
)
from shelfrank.plans.loading import ingest_rating_files
from shelfrank.plans.preparation import prepare_inputs
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import open_store


def rating_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each incoming rating file using its own header, store valid rows and quarantine the rest."""
    return ingest_rating_files(
        Dataset(spark, data_dir).rating_lines, open_store(spark, output)
    )


def orphan_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated books that are missing from the catalogue and log their count as a warning."""
    dataset = Dataset(spark, data_dir)
    return cleaning.summarize_uncatalogued_books(dataset.ratings, dataset.books)


def ratings_clean_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating per user and book, based on the rating date."""
    return cleaning.get_latest_by_date(Dataset(spark, data_dir).ratings)


def ratings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the last logged rating per user and book, including out-of-range ratings."""
    return cleaning.deduplicate_ratings(Dataset(spark, data_dir).ratings)


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the current ratings, upsert the new batch and label each row with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    upsert_ratings(dataset.ratings, store)
    before_df = store.table(
        CURRENT_RATINGS_TABLE,
        step=get_or_assign_batch_step(store, dataset.fingerprint("new_ratings")),
    ).read()
    upsert_ratings(dataset.new_ratings, store)
    return label_merge_outcomes(before_df, store.read(CURRENT_RATINGS_TABLE))


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, unmodified rating histories of 1,000 randomly sampled users."""
    ratings_df = Dataset(spark, data_dir).ratings
    return splitting.filter_by_users(ratings_df, splitting.sample_users(ratings_df))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the first 80% of each user's current ratings 'train' and the rest 'test'."""
    return splitting.label_split(Dataset(spark, data_dir).ratings).drop("date_added")


def user_book_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's train books and relevant test books as sorted arrays."""
    return splitting.collect_book_sets(
        splitting.label_split(Dataset(spark, data_dir).ratings)
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the sparse matrix entries for ratings of at least 1, store both indexes and log the shape."""
    ratings_df = cleaning.current_ratings(
        Dataset(spark, data_dir).ratings, high=float("inf")
    )
    indexed = matrix.index_ratings(materialize(ratings_df.drop("seq", "date_added")))
    store = open_store(spark, output)
    store.write("user_index", indexed.user_index)
    store.write("book_index", indexed.book_index)
    matrix.log_matrix_shape("Interaction matrix", indexed.shape())
    return indexed.cells


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape and density of the interaction matrix without building its indexes."""
    pairs_df = cleaning.filter_valid_ratings(
        Dataset(spark, data_dir).ratings, high=float("inf")
    ).select(*cleaning.PAIR_KEYS)
    return matrix.compute_matrix_shape(
        pairs_df.distinct(),
        *(pairs_df.select(key).distinct() for key in cleaning.PAIR_KEYS)
    )


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-centred train ratings used as input to the SVD."""
    return matrix.centre_ratings(
        splitting.create_holdout(Dataset(spark, data_dir).ratings).train
    )


def tower_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train ratings with contiguous indexes and a ``target`` normalized to [0, 1]."""
    indexed_df = matrix.index_ratings(
        splitting.create_holdout(Dataset(spark, data_dir).ratings).train
    ).cells
    return indexed_df.withColumn("target", normalize_rating("rating")).drop("rating")


def prepare_train_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the split, book profiles and indexed train matrix, and return train and test summary statistics."""
    return prepare_inputs(Dataset(spark, data_dir), open_store(spark, output))
