"""Reference SQL for the hybrid recommender queries."""

from shelfrank.queries.content_sql import CONTENT_LISTS
from shelfrank.queries.fusion_sql import rank_fusion_ctes
from shelfrank.queries.item_based_sql import CF_LISTS
from shelfrank.queries.popularity_sql import POPULARITY_LISTS
from shelfrank.queries.shared_sql import SPLIT_CTE

THREE_MODEL_LISTS = f"""
WITH {SPLIT_CTE}, {POPULARITY_LISTS}, {CONTENT_LISTS}, {CF_LISTS},
lists AS (
    SELECT 'popularity' AS model_name, * FROM popularity_lists
    UNION ALL SELECT 'content', * FROM content_lists
    UNION ALL SELECT 'cf', * FROM cf_lists),
shares AS (
    SELECT 'start' AS weight_set, *
    FROM (VALUES ('popularity', 1, 0.2), ('content', 2, 0.4), ('cf', 3, 0.4)) given(model_name, model_no, weight)),
{rank_fusion_ctes("lists", "shares")}
SELECT * EXCLUDE (weight_set) FROM fused
"""
