"""Rank fusion queries over recommendation lists from external models."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models import PopularityModel
from shelfrank.models.hybrid import fuse_with_fallback
from shelfrank.operators.fusion import fuse, model_contributions
from shelfrank.operators.lists import list_heads, remove_seen
from shelfrank.operators.splitting import create_holdout, filter_by_users
from shelfrank.operators.tuning import RecallObjective, search_weights, single_moves
from shelfrank.plans.reranking import rerank_lists
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.store import open_store

# Source models to fuse, with their weights, and the number of top-ranked books to use from each list.
SOURCE_WEIGHTS = {"chart": 0.1, "shelf": 0.3, "friends": 0.3, "editor": 0.3}
LIST_DEPTH = 20


def lists_remove_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove books in each user's train history from the source lists, preserving order."""
    data = Dataset(spark, data_dir)
    return remove_seen(data.model_lists, create_holdout(data.ratings).train)


def lists_fuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the source lists into a single top-10 list per user."""
    source_lists = Dataset(spark, data_dir).model_lists
    return fuse(
        list_heads(source_lists, LIST_DEPTH),
        SOURCE_WEIGHTS,
        n_rows=source_lists.count(),
    ).drop("ranks")


def lists_fuse_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen books per test user by rank fusion, falling back to popularity if there are no candidates."""
    data = Dataset(spark, data_dir)
    split = create_holdout(data.ratings)
    candidates = filter_by_users(
        list_heads(data.model_lists, LIST_DEPTH, seen=split.train), split.test_users
    )
    popularity = PopularityModel.fit(split.train)
    lists = fuse_with_fallback(
        candidates,
        SOURCE_WEIGHTS,
        split.test_users,
        lambda users: popularity.recommend(split.train, users, 10),
        10,
    )
    return lists.select("user_id", "rank", "book_id", "score", "source")


def lists_rerank_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a reranker on source model ranks and user and book features, then write each user's reranked top 10."""
    return rerank_lists(
        Dataset(spark, data_dir), open_store(spark, output), SOURCE_WEIGHTS
    )


def fusion_model_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source model's contribution to the fused lists."""
    source_lists = Dataset(spark, data_dir).model_lists
    return model_contributions(
        list_heads(source_lists, LIST_DEPTH),
        SOURCE_WEIGHTS,
        n_rows=source_lists.count(),
    )


def fusion_recall_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test recall@10 for the default weights and for each weight raised or lowered by 10%."""
    weight_sets = {"start": SOURCE_WEIGHTS, **single_moves(SOURCE_WEIGHTS)}
    return _build_recall_objective(Dataset(spark, data_dir)).evaluate(weight_sets)


def fusion_weight_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the source model weights for test recall@10 and write them to the store."""
    search_result = search_weights(
        _build_recall_objective(Dataset(spark, data_dir)), SOURCE_WEIGHTS
    )
    return open_store(spark, output).write(
        "hybrid_weights", search_result.as_table(spark)
    )


def _build_recall_objective(data: Dataset) -> RecallObjective:
    relevant = create_holdout(data.ratings).relevant
    return RecallObjective.prepare(
        list_heads(data.model_lists, LIST_DEPTH), relevant, list(SOURCE_WEIGHTS)
    )
