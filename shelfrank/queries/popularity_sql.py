"""Reference SQL for the popularity queries."""

from shelfrank.queries.evaluation_sql import ranking_metrics_ctes
from shelfrank.queries.preparation_sql import MERGED_CTE
from shelfrank.queries.shared_sql import SPLIT_CTE


def ranking(source: str) -> str:
    """Build a subquery that ranks and scores the books in ``source`` by mean rating."""
    return f"""(
    SELECT book_id, row_number() OVER (ORDER BY round(avg(rating), 8) DESC, count(*) DESC, book_id) AS place,
           count(*) AS n_ratings, avg(rating) AS mean_rating, coalesce(stddev_samp(rating), 0) AS rating_std,
           (avg(rating) - 1) / 4 AS score
    FROM {source} GROUP BY book_id)"""


POPULARITY_LISTS = f"""
popularity_lists AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank, book_id, score
    FROM (SELECT * FROM test_users, {ranking("train")}) ANTI JOIN train USING (user_id, book_id)
    QUALIFY rank <= 20)"""

RANKED_CATALOGUE = f"""
WITH {SPLIT_CTE}
SELECT book_id, place AS rank, coalesce(n_ratings, 0) AS n_ratings, mean_rating, rating_std,
       coalesce(score, 0) AS score
FROM {ranking("train")} FULL JOIN books USING (book_id)
"""

LISTS_BY_POPULARITY = (
    f"WITH {SPLIT_CTE}, {POPULARITY_LISTS} SELECT * FROM popularity_lists"
)

POPULARITY_METRICS = f"""
WITH {SPLIT_CTE}, {POPULARITY_LISTS},
models AS (SELECT 'popularity' AS model_name),
lists AS (SELECT * FROM popularity_lists, models),
{ranking_metrics_ctes([5, 10, 20])}
SELECT k, count(*) AS n_users, avg("precision") AS "precision", avg(recall) AS recall, avg(ndcg) AS ndcg,
       avg("map") AS "map"
FROM measures GROUP BY k
"""

RANKS_AFTER_MERGE = f"""
WITH {MERGED_CTE}
SELECT book_id, later.n_ratings, later.mean_rating, later.place AS rank, earlier.place AS previous_rank
FROM {ranking("merged")} later LEFT JOIN {ranking("kept")} earlier USING (book_id)
"""
