"""SQL equivalents of the preparation queries."""

from shelfrank.queries.content_sql import PROFILES
from shelfrank.queries.shared_sql import DEDUPED_CTE, SPLIT_CTE, kept

PARSED_RATING_LINES = """
WITH records AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
               list_transform(regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)', 1),
                              lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
           END AS fields
    FROM rating_lines),
headers AS (SELECT file_name, fields AS header FROM records WHERE is_header),
texts AS (
    SELECT file_name, line_no, header, fields,
           nullif(trim(fields[list_position(header, 'user_id')], ' '), '') AS u,
           nullif(trim(fields[list_position(header, 'book_id')], ' '), '') AS b,
           nullif(trim(fields[list_position(header, 'rating')], ' '), '') AS r,
           nullif(trim(fields[list_position(header, 'date_added')], ' '), '') AS d
    FROM records JOIN headers USING (file_name) WHERE NOT is_header AND line_text <> ''),
checked AS (
    SELECT *, CASE
        WHEN header IS NULL OR NOT list_has_all(header, ['user_id', 'book_id']) THEN 'bad_file'
        WHEN fields IS NULL OR len(fields) <> len(header) THEN 'bad_shape'
        WHEN u IS NOT NULL AND (NOT regexp_full_match(u, '-?[0-9]+') OR try_cast(u AS BIGINT) IS NULL)
          OR b IS NOT NULL AND (NOT regexp_full_match(b, '-?[0-9]+') OR try_cast(b AS BIGINT) IS NULL)
          OR NOT regexp_full_match(r, '-?[0-9]+([.][0-9]+)?')
          OR d IS DISTINCT FROM strftime(try_cast(d AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM texts)
SELECT file_name, line_no, status,
       if(status = 'ok', u, NULL)::BIGINT AS user_id, if(status = 'ok', b, NULL)::BIGINT AS book_id,
       if(status = 'ok', r, NULL)::DOUBLE AS rating, if(status = 'ok', d || '+00', NULL)::TIMESTAMPTZ AS date_added
FROM checked
"""

ORPHAN_BOOKS = """
SELECT book_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings ANTI JOIN books USING (book_id) WHERE book_id IS NOT NULL GROUP BY ALL
"""

LATEST_RATINGS_BY_DATE = """
SELECT user_id, book_id, rating, seq, date_added FROM ratings
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY date_added DESC NULLS FIRST, seq DESC) = 1
"""

LATEST_RATINGS_BY_SEQ = """
SELECT user_id, book_id, rating, seq, date_added,
       count(DISTINCT seq) OVER (PARTITION BY user_id, book_id) AS n_versions
FROM ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY seq DESC) = 1
"""

MERGED_CTE = f"""{DEDUPED_CTE}, {kept("new_ratings", "delivery")},
merged AS (
    SELECT user_id, book_id, rating, seq, date_added,
           CASE WHEN NOT is_new THEN 'unchanged'
                WHEN count(*) OVER (PARTITION BY user_id, book_id) = 1 THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM (SELECT *, false AS is_new FROM kept UNION ALL SELECT *, true FROM delivery)
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY seq DESC, is_new) = 1)"""

MERGED_RATINGS = f"WITH {MERGED_CTE} SELECT * FROM merged"

SPLIT_RATINGS = f"WITH {SPLIT_CTE} SELECT user_id, book_id, rating, seq, user_pos, split FROM labelled"

SEEN_AND_RELEVANT_BOOKS = f"""
WITH {SPLIT_CTE}
SELECT user_id,
       coalesce(list(book_id ORDER BY book_id) FILTER (split = 'train'), []) AS seen_books,
       coalesce(list(book_id ORDER BY book_id) FILTER (split = 'test' AND rating >= 4), []) AS relevant_books
FROM labelled GROUP BY user_id
"""

_INDEX_COLUMNS = "dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx, dense_rank() OVER (ORDER BY book_id) - 1 AS book_idx"

INDEXED_RATINGS = f"""
WITH cells AS (
    SELECT user_id, book_id, arg_max(rating, seq) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating >= 1 AND NOT isnan(rating) GROUP BY ALL)
SELECT user_id, book_id, {_INDEX_COLUMNS}, rating FROM cells
"""

MATRIX_SHAPE = """
SELECT count(DISTINCT user_id) AS n_rows, count(DISTINCT book_id) AS n_columns,
       count(DISTINCT (user_id, book_id)) AS n_cells, 100 * n_cells / nullif(n_rows * n_columns, 0) AS filled_pct
FROM ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating >= 1 AND NOT isnan(rating)
"""

CENTRED_TRAIN_RATINGS = f"""
WITH {SPLIT_CTE}
SELECT user_id, book_id, avg(rating) OVER () AS global_mean, rating - global_mean AS centred FROM train
"""

INDEXED_TARGETS = f"WITH {SPLIT_CTE} SELECT user_id, book_id, {_INDEX_COLUMNS}, (rating - 1) / 4 AS target FROM train"

SPLIT_SUMMARY = f"""
WITH {SPLIT_CTE}, {PROFILES}
SELECT split, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
       count(DISTINCT book_id) FILTER (text_profile IS NULL) AS n_unknown_books,
       count(DISTINCT book_id) FILTER (text_profile <> '') AS n_profiled_books,
       avg(rating) AS mean_rating, 100 * n_ratings / nullif(n_users * n_books, 0) AS density_pct
FROM (VALUES ('train'), ('test')) parts(split) LEFT JOIN labelled USING (split) LEFT JOIN profiles USING (book_id)
GROUP BY split
"""
