"""Derive tag preferences and recommendations from the books that users liked.

Both functions expect one current rating per user and book.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    ln,
    size,
)

from shelfrank import limits
from shelfrank.functions.numeric import LIKED_RATING, order_by_score_desc
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.ordering import with_row_numbers, top_k
from shelfrank.operators.partitioning import (
    broadcast_if_small,
    join_lookup,
    salted_many_to_many_join,
    split_hot_keys,
    estimate_tasks,
)
from shelfrank.operators.splitting import get_liked_pairs
from shelfrank.sources.scratch import materialize


def compute_tag_preferences(
    ratings: DataFrame,
    book_tags: DataFrame,
    n_books: int,
    top_n: int = 10,
    max_percent: int = 95,
) -> DataFrame:
    """Return each user's top tags by ``score``: the number of their liked books with the tag times the tag's IDF.

    ``book_tags`` has one row per ``book_id`` and ``tag_name``, for a catalogue of ``n_books``. Tags on more than
    ``max_percent`` percent of those books are uninformative and are ignored.

    Ratings are shuffled with arrays of tag indices, which are exploded only after partitioning by user.
    """
    tag_counts = (
        book_tags.groupBy("tag_name")
        .count()
        .filter(100 * col("count") <= max_percent * n_books)
    )
    tag_idfs = tag_counts.select(
        "tag_name", (ln((1 + n_books) / (1 + col("count"))) + 1).alias("idf")
    )
    tags = materialize(
        with_row_numbers(tag_idfs, ["tag_name"], "tag").withColumn(
            "tag", col("tag").cast("int")
        )
    )
    idf_lookup = broadcast_if_small(tags.select("tag", "idf"), tags.count())
    indexed_book_tags = join_lookup(
        book_tags.select("book_id", "tag_name"), tags, "tag_name"
    )
    tag_arrays = indexed_book_tags.groupBy(
        "book_id", floor(col("tag") / limits.GROUP_ROWS.of(book_tags))
    )
    tag_arrays = materialize(
        tag_arrays.agg(collect_list("tag").alias("tags")).select("book_id", "tags")
    )
    rating_counts = ratings.groupBy("book_id").count().join(tag_arrays, "book_id")
    n_tasks = estimate_tasks(
        ratings, rating_counts.agg(F.sum(col("count") * size("tags"))).first()[0] or 0
    )

    def get_top_tags(df: DataFrame) -> DataFrame:
        counts = (
            df.withColumn("tag", explode("tags"))
            .groupBy("user_id", "tag")
            .agg(
                count("*").alias("n_rated"),
                count_if(col("rating") >= LIKED_RATING).alias("n_liked"),
                avg("rating").alias("avg_rating"),
            )
        )
        scores = (
            counts.filter("n_liked > 0")
            .join(idf_lookup, "tag")
            .withColumn("score", col("n_liked") * col("idf"))
        )
        return top_k(scores, ["user_id"], order_by_score_desc("score", "tag"), top_n)

    tagged_ratings = split_hot_keys(ratings, "user_id").map(
        lambda df: salted_many_to_many_join(df, tag_arrays, "book_id", "user_id")
    )
    top_tags = (
        tagged_ratings._replace(
            ordinary=tagged_ratings.ordinary.repartition(n_tasks, "user_id")
        )
        .map(get_top_tags)
        .united()
    )
    named_tags = top_tags.join(tags.select("tag", "tag_name"), "tag")
    return named_tags.select(
        "user_id", "rank", "tag_name", "n_rated", "n_liked", "avg_rating", "score"
    )


def recommend_users_for_books(
    neighbours: DataFrame, ratings: DataFrame, top_n: int = 20
) -> DataFrame:
    """For each ``book_id`` in ``neighbours``, return the top users who liked similar books but have not rated it.

    A user's ``score`` is the sum of the similarities of the ``n_liked`` neighbours that they liked.
    """
    likes = get_liked_pairs(ratings).toDF("user_id", "similar_book_id")
    liked_neighbours = salted_many_to_many_join(
        likes, neighbours.drop("rank"), "similar_book_id", deal_by="user_id"
    )
    scores = liked_neighbours.groupBy(*PAIR_KEYS).agg(
        F.sum("similarity").alias("score"), count("*").cast("int").alias("n_liked")
    )
    top_users = top_k(
        scores.join(ratings, PAIR_KEYS, "left_anti"),
        ["book_id"],
        order_by_score_desc("score", "user_id"),
        top_n,
    )
    return top_users.select("book_id", "rank", "user_id", "score", "n_liked")
