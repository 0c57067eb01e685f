"""Ingest raw CSV data into typed, stored tables."""

import logging
from collections.abc import Collection, Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from shelfrank.concurrency import run_concurrently_by_name
from shelfrank.operators.cleaning import check_catalogue
from shelfrank.plans.preparation import catalogue_profiles
from shelfrank.sources.csv_folder import TEXT_TABLES, read_csv_tables
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.rating_files import VALUE_FORMATS, parse_lines, read_headers
from shelfrank.sources.scratch import ScratchArea
from shelfrank.sources.store import Store

logger = logging.getLogger(__name__)

LINE_KEYS = ["file_name", "line_no"]


def load_csv_folder(
    csv_path: str,
    store: Store,
    rename: Mapping[str, str] | None = None,
    multi_line: Collection[str] = TEXT_TABLES,
) -> Dataset:
    """Validate and store ``ratings``, ``books``, ``tags`` and ``book_tags``, the inputs to all other jobs.

    Also writes Spark's English stop words to ``stop_words``, unless that table already exists.
    """
    tables = read_csv_tables(store.spark, csv_path, rename, multi_line)
    run_concurrently_by_name(
        store.spark, tables, lambda name: store.write(name, tables[name])
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    store.stage(
        "stop_words",
        lambda: create_literal_df(store.spark, zip(stop_words), "word string"),
    )
    data = Dataset(store.spark, store.folder.path)
    check_catalogue(data.ratings, data.books)
    return data


def import_catalogue(
    csv_path: str, store: Store, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Import a catalogue export without ratings, regardless of which book identifier its tag links use.

    Writes the three input tables plus ``book_links``, the tag links keyed by ``book_id``, and returns the stored
    ``book_profiles`` with each book's ``n_links``. Logs a warning with the number of unmatched links, if any.
    """
    tables = read_csv_tables(store.spark, csv_path, rename, with_ratings=False)
    run_concurrently_by_name(
        store.spark, tables, lambda name: store.write(name, tables[name])
    )
    data = Dataset(store.spark, store.folder.path)
    if n_unmatched := data.book_tags.join(
        data.books, "ext_book_id", "left_anti"
    ).count():
        logger.warning("%d tag links match no book", n_unmatched)
    links = data.book_tags.join(data.books, "ext_book_id").select(
        "book_id", "link_no", "tag_id"
    )
    link_counts = (
        store.write("book_links", links)
        .groupBy("book_id")
        .agg(count("*").alias("n_links"))
    )
    profiles = (
        catalogue_profiles(data)
        .join(link_counts, "book_id", "left")
        .fillna(0, "n_links")
    )
    return store.write(
        "book_profiles", profiles.select("book_id", "n_links", "text_profile")
    )


def ingest_rating_files(lines: DataFrame, store: Store) -> DataFrame:
    """Upsert valid lines into ``feed_ratings``, invalid ones into ``quarantine``, and counts into ``feed_files``.

    Lines are keyed by file name and line number, so re-ingesting a file adds no rows. Returns all
    stored lines with their ``status``.
    """
    is_valid = col("status") == "ok"
    with ScratchArea(store.spark) as scratch:
        headers = scratch.materialize(read_headers(lines))
        parsed = scratch.materialize(parse_lines(lines, headers))
        counts = parsed.groupBy("file_name").agg(
            count("*").alias("n_rows"), count_if(~is_valid).alias("n_rejected")
        )
        file_stats = headers.select("file_name", "usable", "n_columns").join(
            counts, "file_name", "left"
        )
        store.table("feed_ratings", LINE_KEYS).upsert(
            parsed.filter(is_valid).select(*LINE_KEYS, *VALUE_FORMATS)
        )
        store.table("quarantine", LINE_KEYS).upsert(
            parsed.filter(~is_valid).select(*LINE_KEYS, "status", "line_text")
        )
        store.table("feed_files", ["file_name"]).upsert(
            file_stats.fillna(0, ["n_rows", "n_rejected"])
        )
    logger.info("Row and column counts per file are in %s", store.path("feed_files"))
    accepted = store.read("feed_ratings").select(
        *LINE_KEYS, lit("ok").alias("status"), *VALUE_FORMATS
    )
    return accepted.unionByName(
        store.read("quarantine").drop("line_text"), allowMissingColumns=True
    )
