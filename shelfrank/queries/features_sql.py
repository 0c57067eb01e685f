"""Reference SQL for the feature queries."""

from shelfrank.queries.item_based_sql import COSINES
from shelfrank.queries.shared_sql import DEDUPED_CTE, TAG_LINKS_CTE, SPLIT_CTE, kept


def _readers(source: str) -> str:
    return f"""(
    SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating,
           coalesce(stddev_samp(rating), 0) AS rating_std, min(rating) AS min_rating, max(rating) AS max_rating,
           ln(1 + count(*)) AS activity, least(1, count(*) / 100) AS capped_activity,
           avg((rating >= 4)::INT) AS high_rating_ratio
    FROM {source} GROUP BY user_id)"""


def _z_score_sql(name: str) -> str:
    return f"""
    ({name} - (SELECT avg({name}) FROM readers))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM readers) AS {name}_z"""


_FEATURES = f"""{DEDUPED_CTE}, {TAG_LINKS_CTE},
readers AS {_readers("kept")},
rated_books AS (
    SELECT book_id, count(*) AS popularity, avg(rating) AS avg_rating,
           coalesce(var_samp(rating), 0) AS rating_variance, sqrt(rating_variance) AS rating_std,
           min(rating) AS min_rating, max(rating) AS max_rating, max_rating - min_rating AS rating_spread,
           ln(1 + count(*)) AS log_popularity, least(1, count(*) / 100) AS capped_popularity,
           (SELECT count(*) FROM links WHERE links.book_id = kept.book_id) AS tag_diversity,
           (SELECT count(DISTINCT tag_id) FROM links WHERE links.book_id = kept.book_id) AS n_distinct_tags
    FROM kept GROUP BY book_id)"""

USER_FEATURES = f"WITH {_FEATURES} SELECT * FROM readers"

BOOK_FEATURES = f"WITH {_FEATURES} SELECT * FROM rated_books"

FEATURE_HISTOGRAMS = f"""
WITH {_FEATURES},
observed AS (
    SELECT 'user_avg_rating' AS feature, avg_rating AS x FROM readers
    UNION ALL SELECT 'user_log_count', activity FROM readers
    UNION ALL SELECT 'user_high_rating_ratio', high_rating_ratio FROM readers
    UNION ALL SELECT 'book_avg_rating', avg_rating FROM rated_books
    UNION ALL SELECT 'book_log_count', log_popularity FROM rated_books
    UNION ALL SELECT 'book_tag_diversity', tag_diversity FROM rated_books),
extents AS (
    SELECT feature, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM observed GROUP BY feature),
binned AS (
    SELECT feature, x, least(29, floor(round(30 * (x - lo) / (hi - lo), 8))) AS bin
    FROM observed JOIN extents USING (feature)),
bins AS (
    SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 30 AS bin_low,
           lo + (bin + 1) * (hi - lo) / 30 AS bin_high
    FROM range(30) numbers(bin), extents)
SELECT bins.*, count(x) AS n_ids FROM bins LEFT JOIN binned USING (feature, bin) GROUP BY ALL
"""

TAGS_IN_LINK_ORDER = f"""
WITH {TAG_LINKS_CTE}
SELECT book_id, list(tag_id ORDER BY link_no) AS tag_ids, list(tag_name ORDER BY link_no) AS tag_names
FROM links WHERE tag_id IS NOT NULL GROUP BY book_id
"""

LINKS_PER_TAG_NAME = f"""
WITH {TAG_LINKS_CTE} SELECT book_id, tag_name, count(*) AS n_links FROM links WHERE tag_name IS NOT NULL GROUP BY ALL
"""

CANDIDATE_FEATURES = f"""
WITH {SPLIT_CTE}, {COSINES},
candidates AS (SELECT DISTINCT user_id, book_id FROM model_lists SEMI JOIN train USING (book_id))
SELECT c.user_id, c.book_id, avg(coalesce(s.similarity, 0)) AS similarity_to_history,
       coalesce(((SELECT epoch_us(max(date_added)) FROM train) - epoch_us(max(h.date_added))) // 86400000000, 0)::INT
           AS recency_days,
       count(*) AS user_history_size, bool_or(h.book_id = c.book_id) AS seen
FROM candidates c JOIN train h USING (user_id)
     LEFT JOIN cosines s ON s.book_a = c.book_id AND s.book_b = h.book_id
GROUP BY c.user_id, c.book_id
"""

BATCH_Z_SCORES = f"""
WITH {_FEATURES}, {kept("new_ratings", "delivery")}
SELECT user_id, {", ".join(map(_z_score_sql, ["avg_rating", "rating_count", "rating_std", "high_rating_ratio"]))}
FROM {_readers("delivery")}
"""

SCALED_FEATURES = f"""
WITH {_FEATURES},
raw AS (
    SELECT 'user' AS entity, user_id AS id, feature, x FROM readers UNPIVOT (x FOR feature IN (
        avg_rating, min_rating, max_rating, rating_count, rating_std, activity, high_rating_ratio))
    UNION ALL
    SELECT 'book', book_id, feature, x FROM rated_books UNPIVOT (x FOR feature IN (
        avg_rating, min_rating, max_rating, popularity, rating_variance, rating_spread, log_popularity,
        tag_diversity)))
SELECT entity, id, feature,
       CASE WHEN feature IN ('rating_count', 'popularity', 'tag_diversity') AND max(x) OVER same <= 1 THEN x
            WHEN min(x) OVER same = max(x) OVER same THEN 0
            ELSE (x - avg(x) OVER same) / stddev_pop(x) OVER same END::FLOAT AS value
FROM raw WINDOW same AS (PARTITION BY entity, feature)
"""

TOP_TAGS_PER_USER = f"""
WITH {DEDUPED_CTE}, {TAG_LINKS_CTE},
tagged AS (SELECT DISTINCT book_id, tag_name FROM links WHERE tag_name IS NOT NULL),
rarity AS (
    SELECT tag_name, ln((1 + (SELECT count(*) FROM books)) / (1 + count(*))) + 1 AS idf
    FROM tagged GROUP BY tag_name HAVING 100 * count(*) <= 95 * (SELECT count(*) FROM books)),
tastes AS (
    SELECT user_id, tag_name, count(*) AS n_rated, count(*) FILTER (rating >= 4) AS n_liked, avg(rating) AS avg_rating,
           n_liked * max(idf) AS score
    FROM kept JOIN tagged USING (book_id) JOIN rarity USING (tag_name) GROUP BY user_id, tag_name)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 8) DESC, tag_name))::INT AS rank,
       * EXCLUDE (user_id)
FROM tastes WHERE n_liked > 0 QUALIFY rank <= 10
"""
