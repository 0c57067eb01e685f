"""Tests for the label model and quality classifier, evaluated on held-out data. Edge-case texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfrank.llm import queries
from shelfrank.llm.hashed_scorer import ALWAYS_NEGATIVE_SCORER, Features, HashedScorer
from shelfrank.llm.label_model import LabelModel
from shelfrank.llm.labellers import abuse_labellers, junk_labellers, vote, with_signals
from shelfrank.llm.quality import QualityIssue, QualityClassifier
from shelfrank.sources.literals import create_literal_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_parquet_rows,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def labelled(spark, large_dir):
    return [
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def classifier(labelled):
    docs_df, labels_df = labelled
    return queries.fit_quality_classifier(
        docs_df.where("pmod(xxhash64(text), 3) > 0"), labels_df.drop("quality")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.8)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.base_rate, *model.accuracies], [0.3, *accuracies], atol=0.02
    )
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (true_labels > 0))
        > np.mean(majority_preds == (true_labels > 0)) + 0.05
    )


def test_signals_are_fractions_of_word_count(spark):
    signals = with_signals(
        documents(spark, [(1, "the the the the BUY!! | Idiot, done.")])
    ).first()
    signal_names = (
        "n_words",
        "stop",
        "echoed",
        "recycled",
        "shouted",
        "letterless",
        "name_calling",
        "closing",
        "plain",
    )
    assert [signals[name] for name in signal_names] == [
        8,
        *(n / 8 for n in (4, 3, 1, 1, 1, 1, 1, 6)),
    ]


def test_holdout_predictions_match_human_labels(classifier, labelled):
    docs_df, labels_df = labelled
    holdout_df = docs_df.where("pmod(xxhash64(text), 3) = 0")
    predictions = (
        classifier.classify(holdout_df)
        .drop("text")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert np.mean((predictions.junk_score > 0.5) == (predictions.quality == 0)) > 0.99
    assert (
        predictions[(predictions.quality == 1) & (predictions.toxic == 0)].keep.mean()
        > 0.99
    )
    assert predictions[predictions.toxic == 1].keep.mean() < 0.1
    assert (
        predictions[(predictions.toxic == 1) & (predictions.lang != "en")].keep.mean()
        < 0.2
    )


def test_classifies_edge_case_long_and_duplicate_rows(spark, classifier, small_dir):
    prose = " ".join(
        text for (text,) in read_parquet_rows(small_dir, "conversations", "text")
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:3], "spam " * 200_000, prose]),
        (None, prose),
        (None, prose),
    ]
    predictions_df = classifier.classify(
        with_colliding_columns(documents(spark, rows), "keep", "junk_score")
    )
    assert collect_sorted(predictions_df.select("doc_id", "keep", "size")) == [
        (i, text == prose, "size") for i, text in rows
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_model_fitted_on_empty_or_edge_case_input_keeps_prose(spark, texts):
    docs_df = with_colliding_columns(
        documents(spark, [(i % 5 or None, text) for i, text in enumerate(texts)]),
        "toxic",
        "plain",
    )
    labels_df = create_literal_df(
        spark, [(3, None), (None, 1), (4, 0), (4, 0)], "doc_id bigint, toxic int"
    )
    model = queries.fit_quality_classifier(docs_df, labels_df)
    assert model.classify(docs_df).select("keep").dropna().count() == len(texts)
    assert (
        model.classify(documents(spark, [(1, "This is one of the plain sentences.")]))
        .first()
        .keep
    )


def test_model_is_independent_of_partitioning(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    issues = {"junk": QualityIssue(junk_labellers())}
    single_partition_model, multi_partition_model = (
        QualityClassifier.fit(docs_df.repartition(n), issues, max_training_docs=150)
        for n in (1, 7)
    )
    np.testing.assert_allclose(
        single_partition_model.scorers["junk"].weights,
        multi_partition_model.scorers["junk"].weights,
        atol=1e-6,
    )


def test_query_scores_every_document(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).toPandas().set_index("doc_id")
    assert sorted(scores.index) == sorted(
        doc_id for (doc_id,) in read_parquet_rows(medium_dir, "documents", "doc_id")
    )
    ids, quality = zip(*read_parquet_rows(medium_dir, "labels", "doc_id", "quality"))
    assert np.mean((scores.junk_score[list(ids)] <= 0.5) == np.array(quality)) > 0.98


@pytest.mark.parametrize("n_labels", [0, 200])
def test_keeps_clean_documents_when_flagged_count_is_ten_times_sample_size(
    labelled, n_labels
):
    docs_df, labels_df = labelled
    is_flagged = col("text").rlike(r"(?s)\b(idiot|moron)\b.*\b(stupid|trash)\b")
    oversampled_df = docs_df.where(is_flagged).selectExpr(
        "text", "explode(sequence(1, 50)) as n"
    )
    imbalanced_df = docs_df.select("doc_id", "text").union(
        oversampled_df.selectExpr("null", "concat(text, ' ', n)")
    )
    model = queries.fit_quality_classifier(
        imbalanced_df,
        labels_df.orderBy("doc_id").limit(n_labels),
        max_training_docs=1000,
    )
    predictions = (
        model.classify(docs_df)
        .withColumn("flagged", is_flagged)
        .drop("text")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert oversampled_df.count() > 10_000
    assert (
        predictions[(predictions.quality == 1) & (predictions.toxic == 0)].keep.mean()
        > 0.97
    )
    assert predictions[predictions.flagged].keep.mean() < 0.05


def test_keeps_documents_after_single_class_training_or_at_score_threshold(spark):
    docs_df = documents(spark, [(i, f"text number {i}") for i in range(30)])
    single_class_model = QualityClassifier.fit(
        docs_df, {"any": QualityIssue({"always": vote(yes=True)})}
    )
    assert single_class_model.classify(docs_df).where("keep").count() == 30
    neutral_model = QualityClassifier(
        {},
        {
            "any": HashedScorer(
                0.0, ALWAYS_NEGATIVE_SCORER.columns, ALWAYS_NEGATIVE_SCORER.weights
            )
        },
    )
    assert neutral_model.classify(docs_df).select(
        "any_score", "keep"
    ).distinct().collect() == [(0.5, True)]


def test_abuse_labellers_can_conflict(spark):
    text = "and then the idiot said that the clown had left with all of the others " * 6
    votes_df = with_signals(documents(spark, [(1, text)])).withColumns(
        abuse_labellers()
    )
    assert votes_df.select("name_calling", "contempt", "swearing").first() == (1, -1, 0)


def test_label_model_matches_reference_expectation_maximization():
    rng = np.random.default_rng(1)
    rows = (
        rng.choice([1, -1], (300, 1)) * rng.choice([1, 1, 1, -1, 0], (300, 3))
    ).tolist()
    covered_rows, base_rate, accuracies = (
        [row for row in rows if any(row)],
        0.5,
        [0.9] * 3,
    )

    def likelihood(row, label):
        return math.prod(
            accuracy if row_vote == label else 1 - accuracy
            for row_vote, accuracy in zip(row, accuracies)
            if row_vote
        )

    for _ in range(500):
        posteriors = [
            1
            / (
                1
                + (1 - base_rate)
                * likelihood(row, -1)
                / (base_rate * likelihood(row, 1))
            )
            for row in covered_rows
        ]
        correct_probs = [
            [
                p if row[i] > 0 else 1 - p
                for row, p in zip(covered_rows, posteriors)
                if row[i]
            ]
            for i in range(3)
        ]
        base_rate, accuracies = (sum(posteriors) + 1) / (len(covered_rows) + 2), [
            (sum(probs) + 9) / (len(probs) + 10) for probs in correct_probs
        ]
    model = LabelModel.fit(np.array(rows), np.ones(300))
    np.testing.assert_allclose(
        [model.base_rate, *model.accuracies], [base_rate, *accuracies], atol=1e-6
    )


def test_scorer_matches_dense_logistic_regression():
    rng = np.random.default_rng(2)
    dense = rng.random((3000, 3)) * (rng.random((3000, 3)) < 0.5)
    sample_weights = rng.random(3000) + 0.5
    targets = (
        1 / (1 + np.exp(1 - dense @ [3, -3, 2])) + rng.normal(0, 0.05, 3000)
    ).clip(0, 1)
    design_matrix = np.column_stack([np.ones(3000), dense])
    weights = np.zeros(4)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (sample_weights * p * (1 - p)) @ design_matrix
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (sample_weights * (p - targets))
        )
    features = Features(3000, *np.nonzero(dense), dense[dense != 0])
    np.testing.assert_allclose(
        HashedScorer.fit(features, targets, sample_weights).probabilities(features),
        p,
        atol=2e-3,
    )
