"""Reference SQL for the item-based collaborative filtering queries."""

from shelfrank.queries.shared_sql import SPLIT_CTE, top_n_per_user_sql

COSINES = """
moments AS (SELECT book_id, sum(rating) AS total, sum(rating * rating) AS squares FROM train GROUP BY book_id),
products AS (
    SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS n_common, sum(a.rating * b.rating) AS product
    FROM train a JOIN train b USING (user_id) GROUP BY ALL),
cosines AS (
    SELECT book_a, book_b, n_common, product / (sqrt(a.squares) * sqrt(b.squares)) AS similarity
    FROM products JOIN moments a ON a.book_id = book_a JOIN moments b ON b.book_id = book_b),
ranked_cosines AS (
    SELECT *, (row_number() OVER (PARTITION BY book_a ORDER BY round(similarity, 8) DESC, book_b))::INT AS rank
    FROM cosines WHERE book_a <> book_b)"""

_CORRELATIONS = f"""{COSINES},
correlations AS (
    SELECT a.book_id AS book_a, b.book_id AS book_b, n_common,
           greatest(-1, least(1, coalesce(
               (n * coalesce(product, 0) - a.total * b.total)
               / nullif(sqrt((n * a.squares - a.total ** 2) * (n * b.squares - b.total ** 2)), 0), 0))) AS similarity
    FROM (SELECT count(DISTINCT user_id) AS n FROM train) JOIN moments a ON true JOIN moments b ON true
         LEFT JOIN products p ON p.book_a = a.book_id AND p.book_b = b.book_id)"""


def _predictions_sql(similarity_table: str, k: int) -> str:
    return f"""
SELECT user_id, book_id, rating,
       if(abs(sum(s)) > 1e-12, greatest(1, least(5, sum(s * own_rating) / sum(s))), 0) AS prediction
FROM (SELECT user_id, t.book_id, t.rating, h.rating AS own_rating, coalesce(similarity, 0) AS s
      FROM test t LEFT JOIN train h USING (user_id)
           LEFT JOIN {similarity_table} ON book_a = t.book_id AND book_b = h.book_id
      QUALIFY row_number() OVER (PARTITION BY user_id, t.book_id ORDER BY round(s, 8) DESC, h.book_id) <= {k})
GROUP BY user_id, book_id, rating"""


def _cf_lists_ctes(similarity_table: str) -> str:
    return f"""
cf_votes AS (
    SELECT user_id, book_b AS book_id, greatest(1, least(5, sum(similarity * rating) / sum(similarity))) AS score
    FROM (SELECT user_id, book_b, similarity, rating FROM train JOIN {similarity_table} ON book_id = book_a
          QUALIFY row_number() OVER (PARTITION BY user_id, book_b ORDER BY round(similarity, 8) DESC, book_a) <= 10)
    GROUP BY user_id, book_b HAVING abs(sum(similarity)) > 1e-12),
cf_lists AS ({top_n_per_user_sql("cf_votes ANTI JOIN train USING (user_id, book_id)", 20)})"""


CF_LISTS = f"{COSINES}, {_cf_lists_ctes('cosines')}"

COSINE_PAIRS = (
    f"WITH {SPLIT_CTE}, {COSINES} SELECT * FROM cosines WHERE book_a < book_b"
)

PEARSON_PAIRS = f"WITH {SPLIT_CTE}, {_CORRELATIONS} SELECT * FROM correlations WHERE book_a < book_b AND n_common > 0"

NEAREST_BOOKS_WITH_TITLES = f"""
WITH {SPLIT_CTE}, {COSINES}
SELECT book_a AS book_id, rank, book_b AS similar_book_id, similarity, original_title AS similar_title
FROM ranked_cosines LEFT JOIN books ON books.book_id = book_b WHERE rank <= 10
"""

COSINE_PREDICTIONS = f"WITH {SPLIT_CTE}, {COSINES} {_predictions_sql('cosines', 10)}"

PEARSON_PREDICTIONS = (
    f"WITH {SPLIT_CTE}, {_CORRELATIONS} {_predictions_sql('correlations', 10)}"
)

ERROR_BY_NEIGHBOURS = f"WITH {SPLIT_CTE}, {COSINES}" + " UNION ALL ".join(f"""
    SELECT {k} AS k, count(*) AS n_test, count(*) FILTER (prediction > 0) AS n_predicted,
           sqrt(avg((prediction - rating) ** 2) FILTER (prediction > 0)) AS rmse
    FROM ({_predictions_sql("cosines", k)})""" for k in (5, 10, 20, 50))

LISTS_BY_NEIGHBOURS = f"WITH {SPLIT_CTE}, {CF_LISTS} SELECT * FROM cf_lists"

LISTS_BY_CORRELATED_NEIGHBOURS = f"WITH {SPLIT_CTE}, {_CORRELATIONS}, {_cf_lists_ctes('correlations')} SELECT * FROM cf_lists"

LISTS_BY_PRUNED_NEIGHBOURS = f"""
WITH {SPLIT_CTE}, {COSINES}, {_cf_lists_ctes("(SELECT * FROM ranked_cosines WHERE rank <= 50)")} SELECT * FROM cf_lists
"""

SIMILARITY_TO_FIRST_LISTED_BOOKS = f"""
WITH {SPLIT_CTE}, {_CORRELATIONS},
requested AS (
    SELECT DISTINCT first(book_id) OVER (PARTITION BY user_id, model_name ORDER BY list_pos) AS book_a,
           book_id AS book_b
    FROM model_lists)
SELECT book_a, book_b, r.similarity IS NOT NULL AS known, coalesce(c.n_common, 0) AS n_common,
       CASE WHEN known THEN if(book_a = book_b, 1, r.similarity) END AS pearson,
       CASE WHEN known THEN coalesce(c.similarity, 0) END AS cosine
FROM requested LEFT JOIN correlations r USING (book_a, book_b) LEFT JOIN cosines c USING (book_a, book_b)
"""
