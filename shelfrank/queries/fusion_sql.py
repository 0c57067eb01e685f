"""Reference SQL for the rank fusion queries."""

from shelfrank.queries.popularity_sql import POPULARITY_LISTS
from shelfrank.queries.shared_sql import LISTS_CTE, SPLIT_CTE


def rank_fusion_ctes(lists_table: str, weights_table: str) -> str:
    """Build the ``offers`` (weighted candidates) and ``fused`` (top 10 per user) CTEs for each ``weight_set``."""
    return f"""
offers AS (
    SELECT weight_set, user_id, book_id, model_name, model_no, rank AS place, weight / log2(rank + 1) AS term
    FROM {lists_table} JOIN {weights_table} USING (model_name) WHERE rank <= 20),
fused AS (
    SELECT weight_set, user_id,
           (row_number() OVER (PARTITION BY weight_set, user_id
                               ORDER BY round(sum(term), 8) DESC, min(100 * model_no + place)))::INT AS rank,
           book_id, sum(term) AS score, count(*)::INT AS n_models
    FROM offers GROUP BY weight_set, user_id, book_id QUALIFY rank <= 10)"""


_SOURCE_WEIGHTS_CTE = """
suppliers AS (
    SELECT 'start' AS weight_set, model_name, model_no, weight::DOUBLE AS weight
    FROM (VALUES ('chart', 1, 0.1), ('shelf', 2, 0.3), ('friends', 3, 0.3), ('editor', 4, 0.3))
         given(model_name, model_no, weight))"""

_UNSEEN_CTES = f"""{SPLIT_CTE}, {LISTS_CTE},
unseen AS (
    SELECT user_id, model_name, (row_number() OVER (PARTITION BY user_id, model_name ORDER BY lists.rank))::INT AS rank,
           book_id, lists.rank AS original_rank
    FROM lists ANTI JOIN train USING (user_id, book_id))"""

UNSEEN_ENTRIES = f"WITH {_UNSEEN_CTES} SELECT * FROM unseen"

FUSED_LISTS = f"WITH {LISTS_CTE}, {_SOURCE_WEIGHTS_CTE}, {rank_fusion_ctes('lists', 'suppliers')} SELECT * EXCLUDE (weight_set) FROM fused"

FUSED_LISTS_WITH_POPULARITY_FALLBACK = f"""
WITH {_UNSEEN_CTES}, {_SOURCE_WEIGHTS_CTE}, {rank_fusion_ctes("unseen", "suppliers")}, {POPULARITY_LISTS}
SELECT user_id, rank, book_id, score, 'hybrid' AS source FROM fused SEMI JOIN test_users USING (user_id)
UNION ALL
SELECT user_id, rank, book_id, NULL, 'fallback' FROM popularity_lists ANTI JOIN fused USING (user_id) WHERE rank <= 10
"""

SOURCE_CONTRIBUTIONS = f"""
WITH {LISTS_CTE}, {_SOURCE_WEIGHTS_CTE}, {rank_fusion_ctes("lists", "suppliers")}
SELECT model_name, count(term) AS n_offered, count(score) AS n_chosen, count(*) FILTER (n_models = 1) AS n_sole,
       coalesce(sum(term) FILTER (score IS NOT NULL) / (SELECT sum(score) FROM fused), 0) AS score_share
FROM suppliers LEFT JOIN offers USING (model_name) LEFT JOIN fused USING (user_id, book_id) GROUP BY model_name
"""

RECALL_BY_WEIGHT_PERTURBATION = f"""
WITH {SPLIT_CTE}, {LISTS_CTE}, {_SOURCE_WEIGHTS_CTE},
moved AS (
    SELECT m.model_name || '_' || direction AS weight_set, s.model_name, s.model_no,
           s.weight * if(s.model_no = m.model_no, factor, 1) AS weight
    FROM suppliers s, suppliers m, (VALUES ('up', 1.1), ('down', 0.9)) moves(direction, factor)),
weight_sets AS (
    SELECT * FROM suppliers
    UNION ALL SELECT * REPLACE (weight / sum(weight) OVER (PARTITION BY weight_set) AS weight) FROM moved),
{rank_fusion_ctes("lists", "weight_sets")},
found AS (
    SELECT weight_set, sum(1 / n_relevant) AS total
    FROM fused JOIN relevant USING (user_id, book_id) JOIN liking_users USING (user_id) GROUP BY weight_set)
SELECT weight_set, n_users, coalesce(total, 0) / nullif(n_users, 0) AS recall
FROM (SELECT DISTINCT weight_set, (SELECT count(*) FROM liking_users) AS n_users FROM weight_sets)
     LEFT JOIN found USING (weight_set)
"""
