"""Reference SQL for the rating history queries."""

from shelfrank.queries.shared_sql import DEDUPED_CTE

_DATED_RATINGS_CTE = """
dated AS (
    SELECT DISTINCT seq, user_id, book_id, rating, date_added, epoch_us(date_added) AS micros FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND date_added IS NOT NULL)"""


def _prior_stats_sql(join_key: str) -> str:
    return f"""
    SELECT now.seq, count(*) AS n, avg(past.rating) AS mean, max(past.micros) AS latest
    FROM dated now JOIN lasting past
        ON past.{join_key} = now.{join_key} AND past.micros < now.micros AND now.micros <= past.replaced_at
    GROUP BY now.seq"""


POINT_IN_TIME_STATS = f"""
WITH {_DATED_RATINGS_CTE},
lasting AS (
    SELECT *, lead(micros, 1, 9e18::BIGINT) OVER (PARTITION BY user_id, book_id ORDER BY micros, seq) AS replaced_at
    FROM dated)
SELECT seq, user_id, book_id, rating, date_added,
       coalesce(reader.n, 0) AS user_history_size, reader.mean AS user_avg_rating,
       coalesce(book.n, 0) AS book_popularity, book.mean AS book_avg_rating,
       ((micros - reader.latest) // 86400000000)::INT AS recency_days
FROM dated LEFT JOIN ({_prior_stats_sql("user_id")}) reader USING (seq) LEFT JOIN ({_prior_stats_sql("book_id")}) book USING (seq)
"""

ONE_STAR_EVENT_WINDOW_STATS = f"""
WITH {_DATED_RATINGS_CTE}
SELECT e.seq AS event_seq, e.book_id, e.date_added AS event_time,
       count(*) FILTER (r.micros < e.micros) AS n_before, avg(r.rating) FILTER (r.micros < e.micros) AS avg_before,
       count(*) FILTER (r.micros > e.micros) AS n_after, avg(r.rating) FILTER (r.micros > e.micros) AS avg_after
FROM dated e JOIN dated r ON r.book_id = e.book_id AND abs(r.micros - e.micros) <= 168 * 3600000000
WHERE e.rating = 1
GROUP BY ALL
"""

HALF_HOUR_SESSIONS = f"""
WITH {_DATED_RATINGS_CTE},
pauses AS (SELECT *, micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros, seq) AS pause FROM dated),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60000000) OVER (PARTITION BY user_id ORDER BY micros, seq) AS number
    FROM pauses)
SELECT user_id, min(date_added) AS session_start, max(date_added) AS session_end, count(*) AS n_ratings,
       count(DISTINCT book_id) AS n_books, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, number
"""

STATS_BY_YEAR_AND_SEGMENT = f"""
WITH {DEDUPED_CTE},
readers AS (SELECT user_id, count(*) AS n FROM kept GROUP BY user_id),
placed AS (
    SELECT *, coalesce(year(make_timestamp(epoch_us(date_added)))::VARCHAR, 'unknown') AS own_year,
           if(n <= (SELECT greatest(1, floor(median(n) / 4)) FROM readers), 'cold', 'active') AS own_segment
    FROM kept JOIN readers USING (user_id))
SELECT coalesce(own_year, 'all') AS rating_year, coalesce(own_segment, 'all') AS segment, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books, avg(rating) AS avg_rating,
       avg((rating >= 4)::INT) AS high_rating_ratio
FROM placed GROUP BY CUBE (own_year, own_segment)
"""
