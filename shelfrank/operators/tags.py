"""Aggregate user-assigned tags and build book text profiles from them.

Book-tag links reference a book by ``ext_book_id``, which is shared across editions. Links are therefore aggregated
by ``ext_book_id`` before they are joined to the books.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
)

from shelfrank.functions.text import strip
from shelfrank.operators.ordering import get_top_rows
from shelfrank.operators.partitioning import join_lookup


def get_latest_tag_names(tags: DataFrame) -> DataFrame:
    """Return the latest ``tag_name`` for each tag, which may be null."""
    return tags.groupBy("tag_id").agg(max_by("tag_name", "row_no").alias("tag_name"))


def join_tag_names(book_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_name`` to each link, dropping links with a null ``ext_book_id`` or no tag name."""
    tag_names = get_latest_tag_names(tags).filter(col("tag_name").isNotNull())
    return join_lookup(
        book_tags.filter(col("ext_book_id").isNotNull()), tag_names, "tag_id"
    )


def get_most_used_tags(
    book_tags: DataFrame, tags: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` tags by link count. Unnamed tags are labelled with their id."""
    link_counts = (
        book_tags.filter(col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(count("*").alias("n_links"))
    )
    label = coalesce("tag_name", concat(lit("Tag "), "tag_id"))
    return (
        get_top_rows(link_counts, [desc("n_links"), "tag_id"], top_n)
        .join(get_latest_tag_names(tags), "tag_id", "left")
        .select("rank", "tag_id", label.alias("tag_label"), "n_links")
    )


def collect_tag_lists(
    books: DataFrame, book_tags: DataFrame, tags: DataFrame
) -> DataFrame:
    """Collect each tagged book's ``tag_ids`` and ``tag_names`` into parallel arrays in link order."""
    links = join_lookup(
        book_tags.dropna(subset=["ext_book_id", "tag_id"]),
        get_latest_tag_names(tags),
        "tag_id",
        "left",
    )
    tag_lists = links.groupBy("ext_book_id").agg(
        _collect_in_link_order("tag_id", "tag_name").alias("links")
    )
    return join_lookup(books, tag_lists, "ext_book_id").selectExpr(
        "book_id", "links.tag_id as tag_ids", "links.tag_name as tag_names"
    )


def build_tag_vectors(
    books: DataFrame, book_tags: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count the links (``n_links``) for each book and exact ``tag_name``."""
    counts = (
        join_tag_names(book_tags, tags)
        .groupBy("ext_book_id", "tag_name")
        .agg(count("*").alias("n_links"))
    )
    return join_lookup(books, counts, "ext_book_id").select(
        "book_id", "tag_name", "n_links"
    )


def count_tags_per_book(books: DataFrame, book_tags: DataFrame) -> DataFrame:
    """Count each tagged book's links (``tag_diversity``) and distinct tags (``n_distinct_tags``)."""
    counts = (
        book_tags.filter(col("ext_book_id").isNotNull())
        .groupBy("ext_book_id")
        .agg(
            count("*").alias("tag_diversity"),
            count_distinct("tag_id").alias("n_distinct_tags"),
        )
    )
    return join_lookup(books, counts, "ext_book_id").select(
        "book_id", "tag_diversity", "n_distinct_tags"
    )


def build_text_profiles(
    books: DataFrame, links: DataFrame | None, text_column: str = "original_title"
) -> DataFrame:
    """Build each book's ``text_profile``: its title, then any tag names from ``join_tag_names`` in link order."""
    if links is None:
        return books.select(
            "book_id", coalesce(strip(text_column), lit("")).alias("text_profile")
        )
    tag_text = array_join(_collect_in_link_order("tag_name")["tag_name"], " ")
    tag_texts = links.groupBy("ext_book_id").agg(tag_text.alias("tag_text"))
    profile = strip(concat_ws(" ", strip(text_column), "tag_text"))
    return join_lookup(books, tag_texts, "ext_book_id", "left").select(
        "book_id", profile.alias("text_profile")
    )


def build_profile_fragments(
    books: DataFrame, links: DataFrame, text_column: str = "original_title"
) -> DataFrame:
    """Return the text of ``build_text_profiles`` as one row per title or link, for profiles too large for one row.

    Fragments are ordered by ascending ``piece_no``. It is null for the title, which therefore sorts first.
    """
    titles = books.select(
        "book_id",
        lit(None).cast("long").alias("piece_no"),
        col(text_column).alias("text"),
    )
    tag_names = books.join(links, "ext_book_id").selectExpr(
        "book_id", "link_no as piece_no", "tag_name as text"
    )
    return titles.unionByName(tag_names)


def _collect_in_link_order(*columns: str) -> Column:
    return sort_array(collect_list(struct("link_no", *columns)))
