"""Tests for reading and validating inputs."""

import logging
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from shelfrank.plans.loading import (
    import_catalogue,
    ingest_rating_files,
    load_csv_folder,
)
from shelfrank.sources.csv_folder import read_csv_tables
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.schemas import InputError
from tests.building import make_arrow_table, settings, table

# A synthetic export with no sequence columns, whose tag links reference books directly by book_id.
PLAIN_EXPORT = {
    "ratings": "book_id,user_id,stars\n7,1,5\n8,1,nan\n7,1,2\n",
    "books": 'isbn,book_id,original_title\nx,7,"Two\nlines"\n',
    "tags": "tag_id,tag_name\n1,old\n1,new\n",
    "book_tags": "book_id,tag_id\n7,1\n",
}


def write_export(folder, files) -> str:
    for name, text in files.items():
        if text is not None:
            (folder / f"{name}.csv").write_text(text)
    return str(folder)


def _double_columns(name: str) -> list[str]:
    return ["rating"] if name == "ratings" else []


def test_csv_without_sequence_columns_uses_line_order(spark, tmp_path):
    tables = read_csv_tables(
        spark, write_export(tmp_path, PLAIN_EXPORT), rename={"stars": "rating"}
    )
    assert sorted(tables["ratings"].collect()) == [
        (1, 1, 7, 5.0, None),
        (2, 1, 8, None, None),
        (3, 1, 7, 2.0, None),
    ]
    assert tables["books"].collect() == [(7, 7, "Two\nlines", None, None, None)]
    assert sorted(tables["tags"].collect()) == [(1, 1, "old"), (2, 1, "new")]
    assert tables["book_tags"].collect() == [(1, 7, 1)]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"tags": None}, "'tags' is missing"),
        ({"ratings": "book_id,rating\n7,5\n"}, "'ratings' lacks.*user_id"),
        ({"books": ""}, "'books' lacks.*book_id"),
        (
            {"book_tags": "site_id,tag_id\n7,1\n"},
            "'book_tags' lacks a book key.*shares none.*--rename",
        ),
        (
            {"book_tags": "isbn,original_title,tag_id\n"},
            "'book_tags' lacks a book key.*shares isbn, original_title",
        ),
        ({"book_tags": "book_id,tag\n7,1\n"}, "'book_tags' lacks.*tag_id"),
    ],
)
def test_invalid_csv_folder_raises_descriptive_error(spark, tmp_path, damage, message):
    with pytest.raises(InputError, match=message):
        read_csv_tables(spark, write_export(tmp_path, PLAIN_EXPORT | damage))


def test_missing_rating_column_logs_warning(spark, tmp_path, caplog):
    read_csv_tables(spark, write_export(tmp_path, PLAIN_EXPORT))
    assert "'ratings' has no rating" in caplog.text


def test_tag_links_use_the_only_shared_column_as_join_key(tmp_path, store, caplog):
    files = {
        "books": "book_id,ext_book_id,site_id,original_title\n7,1,50,First\n8,2,50,Second\n9,3,,Third\n",
        "book_tags": "site_id,tag_id\n50,1\n50,\n,1\n3,1\n",
    }
    profiles_df = import_catalogue(
        write_export(tmp_path, PLAIN_EXPORT | files | {"ratings": None}), store
    )
    assert sorted(profiles_df.collect()) == [
        (7, 2, "First new"),
        (8, 2, "Second new"),
        (9, 0, "Third"),
    ]
    assert set(store.read("book_links").collect()) == {
        (7, 1, 1),
        (7, 2, None),
        (8, 1, 1),
        (8, 2, None),
    }
    assert "2 tag links match no book" in caplog.text


def test_ratings_csv_with_extra_column_is_read_in_parallel(spark, tmp_path):
    lines = "".join(f"{n},1,7,5,some note\n" for n in range(2000))
    folder = write_export(
        tmp_path,
        PLAIN_EXPORT | {"ratings": f"seq,user_id,book_id,rating,note\n{lines}"},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        ratings_df = read_csv_tables(spark, folder)["ratings"]
        assert (
            ratings_df.count() == 2000
            and ratings_df.selectExpr("spark_partition_id()").distinct().count() > 3
        )


def test_line_break_in_extra_column_requires_multi_line_option(spark, tmp_path):
    folder = write_export(
        tmp_path,
        PLAIN_EXPORT | {"ratings": 'seq,user_id,book_id,note\n1,1,7,"two\nlines"\n'},
    )
    assert (
        len(read_csv_tables(spark, folder, multi_line=["ratings"])["ratings"].collect())
        == 1
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_tables(spark, folder)["ratings"].collect()


def test_fingerprint_changes_when_input_is_rewritten_with_same_size(spark, tmp_path):
    fingerprints, sizes = set(), set()
    for rating in (1.0, 5.0):
        pq.write_table(
            make_arrow_table("ratings", [(1, 1, 7, rating)]),
            tmp_path / "ratings.parquet",
            compression="none",
        )
        fingerprints.add(Dataset(spark, str(tmp_path)).fingerprint("ratings"))
        sizes.add((tmp_path / "ratings.parquet").stat().st_size)
    assert (len(fingerprints), len(sizes)) == (2, 1)


def test_invalid_parquet_folder_raises_descriptive_error(spark, tmp_path):
    spark.range(1).toDF("user_id").write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(InputError, match="'ratings' lacks.*book_id"):
        Dataset(spark, str(tmp_path)).require("ratings")
    with pytest.raises(InputError, match="'books' is missing"):
        Dataset(spark, str(tmp_path)).require("books")


def test_load_csv_folder_defaults_to_english_stop_words(tmp_path, store):
    assert ("the",) in load_csv_folder(
        write_export(tmp_path, PLAIN_EXPORT), store
    ).stop_words.collect()


def test_files_are_ingested_once_and_malformed_lines_quarantined(spark, store):
    # Synthetic feed lines, one of them intentionally malformed.
    first_batch = [
        ("a", 0, "book_id,user_id,date_added"),
        ("a", 1, "2,1,2024-01-02 03:04:05"),
        ("a", 2, "two,1,"),
    ]
    ingest_rating_files(table(spark, "rating_lines", first_batch), store)
    ingest_rating_files(
        table(spark, "rating_lines", [*first_batch, ("b", 5, "user_id")]), store
    )
    (accepted,) = store.read("feed_ratings").toArrow().to_pylist()
    assert list(accepted.values()) == [
        "a",
        1,
        1,
        2,
        None,
        datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC),
    ]
    assert store.read("quarantine").collect() == [("a", 2, "bad_value", "two,1,")]
    assert sorted(store.read("feed_files").collect()) == [
        ("a", True, 3, 2, 1),
        ("b", False, 1, 0, 0),
    ]
