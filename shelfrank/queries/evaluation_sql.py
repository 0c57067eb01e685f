"""Reference SQL for the evaluation queries."""

from shelfrank.queries.shared_sql import DEDUPED_CTE, LISTS_CTE, SPLIT_CTE


def ranking_metrics_ctes(ks: list[int]) -> str:
    """Build the ``measures`` CTE of ranking metrics per user, model and cutoff from ``lists`` and ``models``.

    Only users with at least one relevant book are included.
    """
    return f"""
hits AS (
    SELECT user_id, model_name, rank, row_number() OVER (PARTITION BY user_id, model_name ORDER BY rank) AS so_far
    FROM lists JOIN relevant USING (user_id, book_id)),
measures AS (
    SELECT c.user_id, c.model_name, k, n_relevant, count(rank) AS n_hits, n_hits / k AS "precision",
           n_hits / n_relevant AS recall,
           coalesce(sum(1 / log2(rank + 1)), 0)
               / list_sum(list_transform(generate_series(1, least(k, n_relevant)), lambda i: 1 / log2(i + 1))) AS ndcg,
           coalesce(avg(so_far / rank), 0) AS "map"
    FROM (SELECT *, unnest({ks}) AS k FROM liking_users, models) c
         LEFT JOIN hits h ON h.user_id = c.user_id AND h.model_name = c.model_name AND rank <= k
    GROUP BY c.user_id, c.model_name, k, n_relevant)"""


_ROUNDED_MEANS = ", ".join(
    f'round_even(round(10000 * avg("{metric}") FILTER (k = {k}), 8), 0) / 10000 AS {metric}_at_{k}'
    for k in (5, 10)
    for metric in ("precision", "recall", "ndcg", "map")
)

METRICS_PER_USER = f"WITH {SPLIT_CTE}, {LISTS_CTE}, {ranking_metrics_ctes([5, 10])} SELECT * FROM measures"

METRICS_PER_MODEL = f"""
WITH {SPLIT_CTE}, {LISTS_CTE}, {ranking_metrics_ctes([5, 10])}
SELECT model_name, count(DISTINCT user_id) AS n_users, {_ROUNDED_MEANS} FROM measures GROUP BY model_name
"""

METRICS_PER_SEGMENT = f"""
WITH {SPLIT_CTE}, {LISTS_CTE}, {ranking_metrics_ctes([10])},
sizes AS (SELECT user_id, count(*) AS n_train FROM train GROUP BY user_id)
SELECT model_name,
       CASE WHEN n_train IS NULL THEN 'new' WHEN n_train <= threshold THEN 'cold' ELSE 'active' END AS segment,
       count(*) AS n_users, count(rank) AS n_served, avg("precision") AS "precision", avg(recall) AS recall
FROM measures LEFT JOIN sizes USING (user_id)
     LEFT JOIN (SELECT * FROM lists WHERE rank = 1) USING (user_id, model_name),
     (SELECT greatest(1, floor(median(n_train) / 4)) AS threshold FROM sizes)
GROUP BY ALL
"""

CATALOGUE_EXPOSURE = f"""
WITH {DEDUPED_CTE}, {LISTS_CTE},
counts AS (SELECT book_id, count(*) AS n FROM kept GROUP BY book_id),
cuts AS (SELECT quantile_cont(n, 0.25) AS l, quantile_cont(n, 0.75) AS h FROM counts),
entries AS (
    SELECT model_name, book_id, coalesce(n, 0) AS x, book_id IN (SELECT book_id FROM books) AS catalogued
    FROM lists LEFT JOIN counts USING (book_id) WHERE rank <= 10)
SELECT model_name, count(*) AS n_entries, count(DISTINCT book_id) AS n_books,
       count(DISTINCT book_id) FILTER (catalogued) / nullif((SELECT count(*) FROM books), 0) AS coverage,
       avg(x) AS mean_popularity, avg((x < l)::INT) AS tail_share, avg((x >= h)::INT) AS head_share
FROM entries, cuts GROUP BY model_name
"""
