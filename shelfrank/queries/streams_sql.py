"""SQL for the expected contents of the streaming output tables once all input is processed."""

from shelfrank.queries.popularity_sql import ranking
from shelfrank.queries.shared_sql import DEDUPED_CTE, LISTS_CTE, kept

CURRENT_RATINGS = f"WITH {DEDUPED_CTE} SELECT * FROM kept"

RATING_STATUSES = """
SELECT DISTINCT seq, user_id, book_id,
       CASE WHEN user_id IS NULL OR book_id IS NULL THEN 'missing_id'
            WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
            WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
            WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'unknown_book'
            ELSE 'ok' END AS status,
       coalesce(user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5, false) AS accepted
FROM ratings
"""

CURRENT_BOOK_STATS = (
    f"WITH {DEDUPED_CTE} SELECT * EXCLUDE (place) FROM {ranking('kept')}"
)

CURRENT_USER_FEATURES = f"""
WITH {DEDUPED_CTE}
SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, avg((rating >= 4)::INT) AS high_rating_ratio, max(date_added) AS last_rated
FROM kept GROUP BY user_id
"""

DAILY_STATS = """
SELECT make_timestamp(epoch_us(date_added))::DATE AS rating_day, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) FILTER (rating >= 4) AS n_high
FROM (SELECT DISTINCT * FROM ratings)
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND date_added IS NOT NULL
GROUP BY ALL
"""

LIST_HITS_IN_NEW_RATINGS = f"""
WITH {kept("new_ratings")}, {LISTS_CTE},
liked AS (SELECT user_id, book_id, rating FROM kept WHERE rating >= 4),
liking_users AS (SELECT user_id, count(*) AS n_relevant FROM liked GROUP BY user_id),
per_list AS (
    SELECT user_id, model_name, n_relevant, count(rating) AS hits
    FROM lists JOIN liking_users USING (user_id) LEFT JOIN liked USING (user_id, book_id) WHERE rank <= 10 GROUP BY ALL)
SELECT model_name, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 10) AS "precision", avg(hits / n_relevant) AS recall
FROM models LEFT JOIN per_list USING (model_name) GROUP BY model_name
"""

LISTS_WITHOUT_NEWLY_RATED_BOOKS = f"""
WITH {LISTS_CTE},
remaining AS (
    SELECT user_id, model_name, rank AS place, book_id FROM lists ANTI JOIN new_ratings USING (user_id, book_id))
SELECT user_id, model_name, (row_number() OVER (PARTITION BY user_id, model_name ORDER BY place))::INT AS rank, book_id
FROM remaining QUALIFY rank <= 10
"""
