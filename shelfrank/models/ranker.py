"""Second-stage ranker: a logistic regression that re-ranks each user's candidates from several recommenders."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit

from shelfrank.functions.numeric import rank_discount, settled
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.features import describe_books, describe_users
from shelfrank.operators.partitioning import join_lookup
from shelfrank.sources.literals import create_literal_df

INTERCEPT = "intercept"


def describe_candidates(
    ranks_df: DataFrame,
    models: Sequence[str],
    depth: int,
    history: DataFrame,
    books: DataFrame,
    book_tags: DataFrame,
) -> DataFrame:
    """Build features for the ``candidate_ranks`` rows not in ``history``, using no ratings outside that history.

    Each model contributes ``<model>_rank`` and ``<model>_discount``, which default to ``depth + 1`` and 0 if it did
    not recommend the book. Features of a user or book without history are 0, as flagged by ``user_is_known`` and
    ``book_is_known``. Any extra columns of ``ranks_df``, such as a label, come last.
    """
    candidates = ranks_df.join(history, PAIR_KEYS, "left_anti")
    for entity, features in (
        ("user", describe_users(history)),
        ("book", describe_books(history, books, book_tags)),
    ):
        join_key, *names = features.columns
        prefixed = features.toDF(
            join_key, *(f"{entity}_{name}" for name in names)
        ).withColumn(f"{entity}_is_known", lit(1))
        candidates = join_lookup(candidates, prefixed, join_key, "left")
    # Expand the ranks array into columns only after the joins, to keep the shuffled rows narrow.
    rank_features = []
    for index, name in enumerate(models):
        rank = col("ranks")[index]
        rank_features.append(coalesce(rank, lit(depth + 1)).alias(f"{name}_rank"))
        rank_features.append(rank_discount(rank).alias(f"{name}_discount"))
    lookup_cols = candidates.drop(*ranks_df.columns).columns
    extra_cols = ranks_df.drop(*PAIR_KEYS, "ranks", "n_models").columns
    return candidates.select(
        *PAIR_KEYS, "n_models", *rank_features, *lookup_cols, *extra_cols
    ).fillna(0)


def fit_ranker(
    labelled: DataFrame,
    default: Mapping[str, float],
    reg_param: float = 0.002,
    max_iter: int = 30,
) -> DataFrame:
    """Fit a ``weight`` for each ``feature`` from ``describe_candidates``, using ``positive`` as the label.

    Training is distributed and uses every candidate. Returns the ``default`` weights unless both classes are
    present. ``reg_param`` is the L2 penalty, applied to standardised features.
    """
    n_positive, n_total = labelled.agg(count_if("positive"), count("*")).first()
    weights = dict(default)
    if 0 < n_positive < n_total:
        feature_cols = labelled.drop(*PAIR_KEYS, "positive").columns
        features = array_to_vector(
            array(*(col(name).cast("double") for name in feature_cols))
        )
        examples = labelled.select(
            features.alias("features"), col("positive").cast("double").alias("label")
        )
        model = LogisticRegression(regParam=reg_param, maxIter=max_iter).fit(examples)
        weights = dict(zip(feature_cols, model.coefficients.toArray().tolist())) | {
            INTERCEPT: model.intercept
        }
    return create_literal_df(
        labelled.sparkSession, weights.items(), "feature string, weight double"
    )


def score_candidates(ranker: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's ``score``. For a fitted ranker, this is the log odds that the user likes the book."""
    terms = (
        weight * (lit(1) if name == INTERCEPT else col(name))
        for name, weight in sorted(ranker.collect())
    )
    return candidates.select(*PAIR_KEYS, settled(sum(terms, lit(0.0))).alias("score"))
