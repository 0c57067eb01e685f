"""Common table expressions (CTEs) shared by the SQL equivalents of several queries."""


def kept(source_table: str = "ratings", cte_name: str = "kept") -> str:
    """Build a CTE that deduplicates to the latest valid rating per user and book."""
    return f"""
{cte_name} AS (
    SELECT user_id, book_id, rating, seq, date_added FROM {source_table}
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY seq DESC) = 1)"""


def top_n_per_user_sql(scores_table: str, top_n: int) -> str:
    """Build a query for each user's top N books from a table of ``user_id``, ``book_id`` and ``score``."""
    return f"""
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 8) DESC, book_id))::INT AS rank,
           book_id, score
    FROM {scores_table} QUALIFY rank <= {top_n}"""


DEDUPED_CTE = kept()

SPLIT_CTE = f"""{DEDUPED_CTE},
labelled AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS user_pos,
           if(user_pos <= 4 * count(*) OVER (PARTITION BY user_id) // 5, 'train', 'test') AS split
    FROM kept),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test'),
test_users AS (SELECT DISTINCT user_id FROM test),
relevant AS (SELECT user_id, book_id FROM test WHERE rating >= 4),
liking_users AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY ALL)"""

TAG_NAMES_CTE = """
tag_names AS (
    SELECT tag_id, tag_name FROM tags QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY row_no DESC) = 1)"""

TAG_LINKS_CTE = f"""{TAG_NAMES_CTE},
links AS (
    SELECT book_id, link_no, tag_id, tag_name
    FROM books JOIN book_tags USING (ext_book_id) LEFT JOIN tag_names USING (tag_id))"""

LISTS_CTE = """
lists AS (
    SELECT user_id, model_name, book_id,
           (row_number() OVER (PARTITION BY user_id, model_name ORDER BY min(list_pos)))::INT AS rank
    FROM model_lists GROUP BY user_id, model_name, book_id),
models AS (SELECT DISTINCT model_name FROM model_lists)"""
