"""Reference SQL for the exploration queries."""

from shelfrank.queries.shared_sql import SPLIT_CTE, TAG_NAMES_CTE


def _counts(source: str, entity: str) -> str:
    return f"(SELECT count(*) AS x FROM {source} WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id)"


def _basic_stats_sql(source: str) -> str:
    return f"""
SELECT n_interactions, n_users, n_books_rated, n_books_total, n_tags,
       1 - n_interactions / nullif(n_users * n_books_rated, 0) AS sparsity_rated,
       1 - n_interactions / nullif(n_users * n_books_total, 0) AS sparsity_catalog,
       avg_rating, median_rating, std_rating
FROM (SELECT count(*) AS n_interactions, count(DISTINCT user_id) AS n_users,
             count(DISTINCT book_id) AS n_books_rated FROM {source}),
     (SELECT count(*) AS n_books_total FROM books),
     (SELECT count(DISTINCT tag_id) AS n_tags FROM tags),
     (SELECT avg(rating) AS avg_rating, median(rating) AS median_rating, stddev_samp(rating) AS std_rating
      FROM {source} WHERE isfinite(rating))
"""


def _histogram_sql(entity: str) -> str:
    return f"""
WITH counts AS {_counts("ratings", entity)},
extent AS (
    SELECT if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM counts HAVING count(*) > 0),
binned AS (SELECT x, least(49, floor(50 * (x - lo) / (hi - lo))) AS bin FROM counts, extent),
bins AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high
    FROM range(50) numbers(bin), extent)
SELECT bins.*, count(x) AS n_{entity}s FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL
"""


def _popularity_bands_sql(source: str, low_pct: int, high_pct: int) -> str:
    return f"""(
WITH counts AS {_counts(source, "book")},
cuts AS (
    SELECT round(quantile_cont(x, {low_pct / 100}), 6) AS l, median(x) AS m,
           round(quantile_cont(x, {high_pct / 100}), 6) AS h
    FROM counts)
SELECT {low_pct} AS low_pct, {high_pct} AS high_pct, floor(l)::BIGINT AS low_threshold,
       floor(m)::BIGINT AS median_threshold, floor(h)::BIGINT AS high_threshold,
       count(*) FILTER (x >= h) AS n_very_popular, count(*) FILTER (x >= m AND x < h) AS n_popular,
       count(*) FILTER (x >= l AND x < m) AS n_medium, count(*) FILTER (x < l) AS n_tail,
       100 * n_tail / count(*) AS tail_books_pct, 100 * sum(if(x < l, x, 0)) / sum(x) AS tail_ratings_pct
FROM counts, cuts GROUP BY l, m, h)"""


def _cold_entity_stats_sql(source: str, entity: str) -> str:
    return f"""(
SELECT floor(m)::BIGINT AS {entity}_median, floor(avg(x))::BIGINT AS {entity}_mean, t AS {entity}_threshold,
       count(*) FILTER (x <= t) AS cold_{entity}s, 100 * cold_{entity}s / count(*) AS cold_{entity}s_pct
FROM (SELECT x, median(x) OVER () AS m, greatest(1, floor(m / 4))::BIGINT AS t FROM {_counts(source, entity)})
GROUP BY m, t)"""


def _cold_start_stats_sql(source: str, bias_pct: int) -> str:
    return f"""(
WITH ordered AS (
    SELECT x, row_number() OVER (ORDER BY x DESC)
              <= greatest(1, floor(count(*) OVER () * (1 - {bias_pct}::DOUBLE / 100))) AS popular
    FROM {_counts(source, "book")}),
bias AS (
    SELECT count(*) FILTER (popular) AS n_popular_books, min(x) FILTER (popular) AS popularity_threshold,
           100 * sum(x) FILTER (popular) / sum(x) AS popularity_bias_pct
    FROM ordered)
SELECT {bias_pct} AS bias_pct, *
FROM {_cold_entity_stats_sql(source, "user")}, {_cold_entity_stats_sql(source, "book")}, bias,
     (SELECT 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT book_id)) AS sparsity FROM {source}))"""


def _report_section_sql(section: str, stats_sql: str) -> str:
    return f"""
SELECT '{section}' AS section, metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({stats_sql})) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
WHERE metric NOT IN ('low_pct', 'high_pct', 'bias_pct')"""


BASIC_STATS = _basic_stats_sql("ratings")

RATING_VALUE_COUNTS = """
SELECT rating, count(*) AS n_ratings, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ratings WHERE NOT isnan(rating) GROUP BY rating
"""

RATINGS_PER_USER_HISTOGRAM = _histogram_sql("user")

RATINGS_PER_BOOK_HISTOGRAM = _histogram_sql("book")

RATING_COUNT_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, count(*) AS n_ids, avg(x) AS mean_count, median(x) AS median_count,
           min(x) AS min_count, max(x) AS max_count
    FROM {_counts("ratings", entity)}""" for entity in ("user", "book"))

MOST_RATED_BOOKS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, book_id))::INT AS rank, book_id, count(*) AS n_ratings,
       round_even(100 * sum(rating) / count(*), 0) / 100 AS mean_rating
FROM ratings WHERE book_id IS NOT NULL AND isfinite(rating) GROUP BY book_id QUALIFY rank <= 15
"""

MOST_USED_TAGS = f"""
WITH {TAG_NAMES_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, tag_id))::INT AS rank, tag_id,
       coalesce(tag_name, 'Tag ' || tag_id) AS tag_label, count(*) AS n_links
FROM book_tags LEFT JOIN tag_names USING (tag_id)
WHERE tag_id IS NOT NULL GROUP BY tag_id, tag_name QUALIFY rank <= 20
"""

POPULARITY_BANDS = f"{_popularity_bands_sql('ratings', 25, 75)} UNION ALL {_popularity_bands_sql('ratings', 10, 90)}"

COLD_START_STATS = f"{_cold_start_stats_sql('ratings', 90)} UNION ALL {_cold_start_stats_sql('ratings', 95)}"

TRAIN_REPORT = f"""
WITH {SPLIT_CTE}
{_report_section_sql("dataset_stats", _basic_stats_sql("train"))}
UNION ALL {_report_section_sql("long_tail", _popularity_bands_sql("train", 25, 75))}
UNION ALL {_report_section_sql("sparsity_cold_start", _cold_start_stats_sql("train", 90))}
"""
