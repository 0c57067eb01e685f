"""Operations on ranked recommendation lists, stored as ``user_id``, ``model_name``, ``rank`` and ``book_id`` rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from shelfrank.functions.numeric import order_by_score_desc
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.ordering import with_running_totals, top_k
from shelfrank.operators.partitioning import join_lookup, split_hot_keys

LIST_KEYS = ["user_id", "model_name"]
LIST_COLUMNS = ["user_id", "rank", "book_id", "score"]


def deduplicate_entries(input_lists: DataFrame) -> DataFrame:
    """Deduplicate the books in each list, keeping the lowest ``list_pos``."""
    return input_lists.groupBy(*LIST_KEYS, "book_id").agg(
        F.min("list_pos").alias("list_pos")
    )


def list_heads(
    input_lists: DataFrame, top_n: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return the first ``top_n`` distinct books of each list, excluding ``seen``, ranked consecutively from 1."""
    skew_split = split_hot_keys(input_lists, "user_id")
    if seen is not None:
        skew_split = skew_split.map(
            lambda entries: entries.join(seen, PAIR_KEYS, "left_anti")
        )
    top_entries = skew_split.gathered().map(
        lambda entries: top_k(
            deduplicate_entries(entries), LIST_KEYS, ["list_pos"], top_n
        )
    )
    return top_entries.united().select(*LIST_KEYS, "rank", "book_id")


def remove_seen(input_lists: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove the ``seen`` pairs, which must be distinct, and return every remaining entry's new and original rank."""
    seen_flags = seen.select(*PAIR_KEYS, lit(True).alias("seen"))
    skew_split = split_hot_keys(input_lists, "user_id").gathered()
    flagged_entries = skew_split.map(
        lambda entries: deduplicate_entries(entries).join(seen_flags, PAIR_KEYS, "left")
    )
    is_unseen = col("seen").isNull()
    return (
        with_running_totals(
            flagged_entries,
            LIST_KEYS,
            ["list_pos"],
            {"original_rank": lit(1), "rank": is_unseen.cast("int")},
        )
        .filter(is_unseen)
        .select(
            *LIST_KEYS,
            col("rank").cast("int"),
            "book_id",
            col("original_rank").cast("int")
        )
    )


def pair_with_first_book(input_lists: DataFrame) -> DataFrame:
    """Pair each list's first book (``book_a``) with every book in that list (``book_b``), including itself."""
    first_books = input_lists.groupBy(*LIST_KEYS).agg(
        min_by("book_id", "list_pos").alias("book_a")
    )
    return join_lookup(input_lists, first_books, LIST_KEYS).selectExpr(
        "book_a", "book_id as book_b"
    )


def select_top_books(
    scores: DataFrame, top_n: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return each user's ``top_n`` books from one model's scores, excluding the user-book pairs in ``seen``."""
    if seen is not None:
        scores = scores.join(seen, PAIR_KEYS, "left_anti")
    return top_k(
        scores, ["user_id"], order_by_score_desc("score", "book_id"), top_n
    ).select(*LIST_COLUMNS)


def union_model_lists(lists_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the recommendations of several models into one DataFrame with a ``model_name`` column."""
    model_dfs = (
        df.select("user_id", lit(name).alias("model_name"), "rank", "book_id", "score")
        for name, df in lists_by_model.items()
    )
    return reduce(DataFrame.unionByName, model_dfs)


def get_model_names(recommendations: DataFrame) -> DataFrame:
    """Return the distinct model names in ``recommendations``."""
    return recommendations.select("model_name").distinct()
