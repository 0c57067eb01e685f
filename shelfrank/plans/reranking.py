"""Train a reranker on supplied recommendation lists and evaluate it against fixed-weight fusion.

The training ratings are split again. The ranker is trained with features from the earlier part and labels from the
later part, then scores with features from the full training set. Test ratings are used only to flag and count hits.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfrank.models.ranker import describe_candidates, fit_ranker, score_candidates
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.evaluation import compute_mean_metrics
from shelfrank.operators.fusion import DEPTH_FACTOR, Weights, candidate_ranks, fuse
from shelfrank.operators.lists import select_top_books, list_heads, union_model_lists
from shelfrank.plans.preparation import split_stage
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.store import Store

logger = logging.getLogger(__name__)


def rerank_lists(
    data: Dataset, store: Store, weights: Weights, top_n: int = 10
) -> DataFrame:
    """Store ``training_candidates``, ``ranker``, ``scored_candidates``, ``reranked_lists`` and ``comparison``.

    Returns the reranked lists with a ``hit`` flag on each entry. Each model in ``weights`` contributes twice
    ``top_n`` candidates. Rerunning the job on the same store skips completed stages.
    """
    fingerprint = data.fingerprint("ratings", "model_lists", "books", "book_tags")
    store.pin({"inputs": fingerprint, "weights": dict(weights), "top_n": top_n})
    depth = DEPTH_FACTOR * top_n
    split = split_stage(data.ratings, store)
    heads = store.stage("list_heads", lambda: list_heads(data.model_lists, depth))
    n_heads = heads.count()
    candidates = store.stage(
        "offered_books", lambda: candidate_ranks(heads, list(weights), depth, n_heads)
    )

    def build_features(pairs: DataFrame, history: DataFrame) -> DataFrame:
        return describe_candidates(
            pairs, list(weights), depth, history, data.books, data.book_tags
        )

    def build_training_candidates() -> DataFrame:
        inner_split = split_stage(split.train, store.child("inner"))
        return build_features(
            _with_match_flag(candidates, inner_split.relevant, "positive"),
            inner_split.train,
        )

    def compare_with_baseline() -> DataFrame:
        unseen = heads.join(split.train, PAIR_KEYS, "left_anti")
        lists_by_model = {
            "ranker": reranked,
            "fixed_weights": fuse(unseen, weights, top_n, n_heads),
        }
        model_names = create_literal_df(
            store.spark, zip(lists_by_model), "model_name string"
        )
        return compute_mean_metrics(
            union_model_lists(lists_by_model), split.relevant, model_names, [top_n]
        )

    labelled = store.stage("training_candidates", build_training_candidates)
    default_weights = {f"{name}_discount": weight for name, weight in weights.items()}
    ranker = store.stage(
        "ranker", lambda: fit_ranker(labelled, default=default_weights)
    )
    scored = store.stage(
        "scored_candidates",
        lambda: score_candidates(ranker, build_features(candidates, split.train)),
    )
    reranked = store.stage(
        "reranked_lists",
        lambda: _with_match_flag(
            select_top_books(scored, top_n), split.relevant, "hit"
        ),
    )
    for row in store.stage("comparison", compare_with_baseline).collect():
        logger.info("Test recall at %d with %s: %s", top_n, row.model_name, row.recall)
    return reranked


def _with_match_flag(rows: DataFrame, pairs: DataFrame, flag_col: str) -> DataFrame:
    flags = pairs.select(*PAIR_KEYS, lit(True).alias(flag_col))
    return rows.join(flags, PAIR_KEYS, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )
