"""A document quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document. For each quality issue, a ``LabelModel`` estimates their
accuracies from how their votes overlap. Its posteriors are the training targets for a ``HashedScorer``, which then
scores documents from their text alone.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    forall,
    lit,
    ltrim,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import to_list_array, flatten_list_array, lengths
from shelfrank.llm.hashed_scorer import (
    FEATURE_BITS,
    ALWAYS_NEGATIVE_SCORER,
    Features,
    HashedScorer,
    extract_hashed_features,
)
from shelfrank.llm.label_model import LabelModel, logit
from shelfrank.llm.labellers import with_signals
from shelfrank.llm.rows import Columns, with_computed_columns
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import broadcast_if_small, parallelism
from shelfrank.sources.scratch import ScratchArea

_FEATURE_LISTS_DDL = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class QualityIssue:
    """A document quality issue and the labelling functions (``labellers``) that vote on it.

    Labellers are ``vote`` expressions over the ``with_signals`` columns and any annotation columns. If all of them
    abstain, the document is a negative training example with weight ``silence_weight``; documents with votes have weight 1.
    """

    labellers: Mapping[str, Column]
    silence_weight: float = 0.0


@dataclass(frozen=True)
class QualityClassifier:
    """The estimated labeller ``accuracies`` and trained scorer for each quality issue."""

    accuracies: dict[str, dict[str, float]]
    scorers: dict[str, HashedScorer]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        issues: Mapping[str, QualityIssue],
        annotations: DataFrame | None = None,
        id_column: str = "doc_id",
        text: str = "text",
        max_training_docs: int = 10_000,
        max_training_bytes: int = 20 * 2**20,
    ) -> "QualityClassifier":
        """Estimate labeller accuracies from the votes on all documents, and train a scorer for each issue.

        Scorers are trained on a sample of distinct, untruncated texts, limited to ``max_training_docs`` texts,
        ``max_training_bytes`` in total and 1/16 of that per text. The sample is stratified by each issue's weak label
        (positive, negative or abstain). Every stratum gets an equal quota, is sampled by hash and is reweighted to its
        original size. ``annotations`` provides extra labeller input columns for some ids.

        Texts without words are excluded. Every other row, including duplicates and rows with a null id, is counted
        once per matching annotation, or once if it has none. An issue is never predicted unless it has both positive
        and negative examples, so empty input yields a classifier that keeps every text with words. Other columns are
        ignored.
        """
        text_col = col(text).cast("string")
        vote_columns = [f"votes_{i}" for i in range(len(issues))]
        texts = docs.select(col(id_column).alias("id"), text_col.alias("text"))
        signals = with_signals(texts).filter("n_words > 0")
        signals = signals.withColumns(
            {"draw": xxhash64("text"), "size": octet_length("text")}
        ).drop("text")
        with ScratchArea(docs.sparkSession) as scratch:
            if annotations is not None:
                annotations_df = annotations.drop(
                    *set(signals.columns) - {id_column}
                ).withColumnRenamed(id_column, "id")
                signals = signals.join(annotations_df, "id", "left")
            vote_arrays = [
                array(*issue.labellers.values()).cast("array<tinyint>")
                for issue in issues.values()
            ]
            votes_df = scratch.materialize(
                signals.select("draw", "size", *vote_arrays).toDF(
                    "draw", "size", *vote_columns
                )
            )
            # One row per vote pattern, so the collected size depends on the labellers rather than the corpus.
            patterns = votes_df.groupBy(vote_columns).count().toArrow()
            models = {
                column: LabelModel.fit(
                    _to_vote_matrix(patterns[column], issue),
                    patterns["count"].to_numpy(),
                )
                for column, issue in zip(vote_columns, issues.values())
            }
            sample = _draw_training_sample(
                votes_df, models, max_training_docs, max_training_bytes, scratch
            )
        features = _extract_sample_features(texts.drop("id"), sample)

        accuracies, scorers = {}, {}
        for (column, model), (name, issue) in zip(models.items(), issues.items()):
            accuracies[name] = dict(zip(issue.labellers, model.accuracies.tolist()))
            sample_votes = _to_vote_matrix(sample[column], issue)
            targets = sample_votes.any(axis=1) * model.posterior(sample_votes)
            label_weights = np.where(
                sample_votes.any(axis=1), 1.0, issue.silence_weight
            )
            weights = _compute_sample_weights(
                targets > 0.5, label_weights, sample["stands_for"].to_numpy()
            )
            scorers[name] = (
                ALWAYS_NEGATIVE_SCORER
                if weights is None
                else HashedScorer.fit(features, targets, weights)
            )
        return cls(accuracies, scorers)

    def classify(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add each issue's probability as ``<issue>_score`` and a ``keep`` flag, replacing columns with those names.

        A document is kept if it has words and no score exceeds ``threshold``, so null, empty and blank texts are
        rejected. Every row, including duplicates, is scored independently on its full text, however long, without a
        shuffle. Other columns are preserved.
        """
        score_columns = [f"{issue}_score" for issue in self.scorers]
        scorers = dict(zip(score_columns, self.scorers.values()))
        scored = with_computed_columns(
            docs,
            partial(_score_texts, scorers),
            ", ".join(f"{name} double" for name in score_columns),
            text,
        )
        threshold_checks = (col(name) <= threshold for name in score_columns)
        return scored.withColumn(
            "keep", reduce(and_, threshold_checks, _has_words(col(text).cast("string")))
        )


def _has_words(text: Column) -> Column:
    return coalesce(ltrim(text, lit(" \t\n\v\f\r")) != "", lit(False))


def _to_vote_matrix(votes: pa.ChunkedArray, issue: QualityIssue) -> np.ndarray:
    return flatten_list_array(votes).reshape(-1, len(issue.labellers))


def _predict_weak_label(vote_column: str, model: LabelModel) -> Column:
    """Return 0 if all labellers abstain, 1 if the issue's posterior exceeds 0.5, and -1 otherwise."""
    terms = (
        col(vote_column)[i] * weight
        for i, weight in enumerate(logit(model.accuracies).tolist())
    )
    is_positive = sum(terms, lit(float(logit(model.base_rate)))) > 0
    return (
        when(forall(vote_column, lambda vote: vote == 0), 0)
        .when(is_positive, 1)
        .otherwise(-1)
    )


def _draw_training_sample(
    votes_df: DataFrame,
    models: dict[str, LabelModel],
    max_docs: int,
    max_bytes: int,
    scratch: ScratchArea,
) -> pa.Table:
    """Draw a stratified sample sorted by text hash (``draw``), with votes and sampling weights (``stands_for``)."""
    stratum = sum(
        3**i * _predict_weak_label(column, model)
        for i, (column, model) in enumerate(models.items())
    )
    n_votes = sum(
        size(array_remove(column, lit(0).cast("tinyint"))) for column in models
    )
    most_voted_row = F.max(
        struct(n_votes, stratum.alias("stratum"), "size", *models)
    ).alias("ballot")
    deduplicated = (
        votes_df.filter(col("size") <= max_bytes // 16)
        .groupBy("draw")
        .agg(most_voted_row)
    )
    deduplicated = scratch.materialize(deduplicated.select("draw", "ballot.*"))
    stratum_counts = dict(deduplicated.groupBy("stratum").count().collect())
    stratum_size = coalesce(
        *(when(col("stratum") == key, n) for key, n in stratum_counts.items()), lit(1)
    )
    downsampled = deduplicated.filter(pmod("draw", stratum_size) < 2 * max_docs)
    # Sample the strata round-robin, so a small stratum's unused quota goes to the others.
    sample = (
        top_k(downsampled, ["stratum"], ["draw"], max_docs)
        .orderBy("rank", "draw")
        .limit(max_docs)
        .toArrow()
    )
    sample = sample.filter(
        np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ).sort_by("draw")
    strata = sample["stratum"].to_pylist()
    sample_counts = Counter(strata)
    return sample.append_column(
        "stands_for",
        pa.array(
            [stratum_counts[key] / sample_counts[key] for key in strata], pa.float64()
        ),
    )


def _compute_sample_weights(
    is_positive: np.ndarray, label_weights: np.ndarray, sampling_weights: np.ndarray
) -> np.ndarray | None:
    """Return example weights normalised to the sum of ``label_weights``, or None if either class has no weight.

    Positive examples are capped at half the total weight, so a text is rejected for its content and never because of
    the class prior alone.
    """
    weights = label_weights * sampling_weights
    positive_weight = weights[is_positive].sum()
    negative_weight = weights[~is_positive].sum()
    if not (positive_weight and negative_weight):
        return None
    weights = (
        np.where(is_positive, min(1, negative_weight / positive_weight), 1) * weights
    )
    return weights * label_weights.sum() / weights.sum()


def _extract_sample_features(texts: DataFrame, sample: pa.Table) -> Features:
    """Extract features for the sampled texts on the executors and collect them to the driver."""
    sample_hashes = broadcast_if_small(
        texts.sparkSession.createDataFrame(sample.select(["draw"])), len(sample)
    )
    sampled_texts = (
        texts.withColumn("draw", xxhash64("text"))
        .join(sample_hashes, "draw", "left_semi")
        .dropDuplicates(["draw"])
    )
    feature_lists = with_computed_columns(
        sampled_texts.repartition(parallelism(texts)),
        _extract_feature_lists,
        _FEATURE_LISTS_DDL,
        "text",
    )
    feature_lists = feature_lists.drop("text").toArrow().sort_by("draw")
    row_idx = np.repeat(
        np.arange(len(feature_lists), dtype=np.int32), lengths(feature_lists["columns"])
    )
    return Features(
        len(feature_lists),
        row_idx,
        flatten_list_array(feature_lists["columns"]),
        flatten_list_array(feature_lists["values"]),
    )


def _extract_feature_lists(texts: pa.Array) -> Columns:
    features = extract_hashed_features(texts)
    sizes = np.bincount(features.rows, minlength=len(texts))
    return {
        "columns": to_list_array(features.columns, sizes),
        "values": to_list_array(features.values, sizes),
    }


def _score_texts(scorers: dict[str, HashedScorer], texts: pa.Array) -> Columns:
    feature_mask = np.zeros(2**FEATURE_BITS, bool)
    for scorer in scorers.values():
        feature_mask[scorer.columns] = True
    features = extract_hashed_features(texts, feature_mask)
    return {name: scorer.probabilities(features) for name, scorer in scorers.items()}
