"""Tests for the filter audit against a reference that applies the filters in every order. Small tables are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit, when

from shelfrank.llm import queries, queries_sql
from shelfrank.llm.filter_audit import audit_filters, flag_duplicates
from shelfrank.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    random_words,
    with_colliding_columns,
)


def reference_filter_audit(rows, labels):
    def get_failed_filters(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        is_duplicate = doc_id is not None and any(
            i is not None and i < doc_id and (t or "") == text for i, t, _ in rows
        )
        has_excess_caps = 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)
        failure_flags = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            has_excess_caps,
            set(text) & set("#$%&*|"),
            is_duplicate,
        )
        return {
            filter_name for filter_name, failed in zip("ABCDE", failure_flags) if failed
        }

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    steps, total_removed = [], Counter()
    for partition in {lang or "" for _, _, lang in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, lang in rows
            if (lang or "") == partition
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_name in failures
                ]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                failure_sets = [
                    failures for _, failures in docs if filter_name in failures
                ]
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_name}),
                    *removed_by_label,
                )
                steps.append((partition, "".join(order), step, *counts, filter_name))
                total_removed[partition, filter_name] += len(removed_ids)
    return sort_rows(
        (*step[:-1], total_removed[step[0], step[-1]], step[-1]) for step in steps
    )


def test_matches_reference_on_edge_case_long_borderline_and_duplicate_rows(
    spark, tmp_path
):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(100)]
    borderline = [
        unique_words,
        unique_words[:99],
        unique_words[:80] + unique_words[:20],
        unique_words[:79] + unique_words[:21],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, borderline),
        "A" + "é" * 9,
        "A" + "\N{BOOKS}" * 8,
        "Xy " * 300_000,
    ]
    suffixes = ["", " |", " A" * 99]
    texts += [
        " ".join(random_words(rng, rng.choice([50, 150]), 400)) + rng.choice(suffixes)
        for _ in range(30)
    ]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(["en", "de", "", None]))
        for doc_id in [None, None, *range(-5, 150)]
    ]
    rows += [(200 + i, text, "en") for i, text in enumerate(texts)] + rows[:9]
    labels = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, None]),
        )
        for _ in range(120)
    ]
    docs_df = with_colliding_columns(
        documents(spark, rows, "lang string"), "A", "good", "digest", "part"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted(
        queries.filter_interactions(spark, str(tmp_path))
    ) == reference_filter_audit(rows, labels)


def test_overlapping_filters_split_attribution_of_common_removals(spark):
    numbers_df = with_colliding_columns(
        spark.range(12).toDF("n"), "failed", "n_0", "before"
    )
    failure_conditions = {"even": col("n") % 2 == 0, "small": when(col("n") < 3, True)}
    audit_df = audit_filters(numbers_df, failure_conditions, lit(None), separator=">")
    assert collect_sorted(audit_df.drop("part")) == [
        ("even>small", 1, 6, 6, 0, 4, 10, "even"),
        ("even>small", 2, 5, 1, 2, 1, 4, "small"),
        ("small>even", 1, 9, 3, 0, 1, 4, "small"),
        ("small>even", 2, 5, 4, 2, 4, 10, "even"),
    ]
    assert audit_filters(numbers_df.limit(0), failure_conditions, "n").count() == 0
    with pytest.raises(ValueError, match="filters"):
        audit_filters(numbers_df, {}, "n")


def test_flags_only_duplicates_with_greater_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, None), (4, None)]
    flagged_df = flag_duplicates(documents(spark, rows), "text")
    assert collect_sorted(flagged_df) == sort_rows(
        (doc_id, text, doc_id in (2, 4)) for doc_id, text in rows
    )


def test_query_matches_sql(spark, medium_dir):
    expected = run_sql(queries_sql.FILTER_INTERACTIONS_SQL, medium_dir)
    assert_same_rows(queries.filter_interactions(spark, medium_dir), expected)
