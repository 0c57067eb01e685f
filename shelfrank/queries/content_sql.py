"""Reference SQL for the content-based queries."""

from shelfrank.queries.shared_sql import (
    DEDUPED_CTE,
    TAG_LINKS_CTE,
    SPLIT_CTE,
    top_n_per_user_sql,
)


def _strip_whitespace_sql(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _terms(cte_name: str, source: str, id_col: str, text_col: str) -> str:
    # DuckDB lowercases one character at a time, so apply Unicode's special casing for dotted I and final sigma first.
    lowercase_expr = rf"lower(regexp_replace(replace({text_col}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
    return rf"""
{cte_name}_words AS (
    SELECT id, word, lead(word) OVER (PARTITION BY id ORDER BY place) AS next_word
    FROM (SELECT id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
          FROM (SELECT {id_col} AS id, regexp_extract_all({lowercase_expr}, '[\pL\pN_]{{2,}}') AS tokens FROM {source}))
         ANTI JOIN stop_words USING (word)),
{cte_name} AS (
    SELECT id, word AS term, 1 AS n_words, count(*) AS occurrences FROM {cte_name}_words GROUP BY ALL
    UNION ALL
    SELECT id, word || ' ' || next_word, 2, count(*) FROM {cte_name}_words WHERE next_word IS NOT NULL GROUP BY ALL)"""


def _vocabulary_cte(source: str) -> str:
    return f"""
vocabulary AS (
    SELECT term, sum(occurrences)::BIGINT AS total, count(*) AS n_texts,
           ln((1 + (SELECT count(*) FROM {source})) / (1 + count(*))) + 1 AS idf
    FROM terms GROUP BY term HAVING 100 * count(*) <= 95 * (SELECT count(*) FROM {source})
    ORDER BY total DESC, term LIMIT 1000)"""


def _tfidf_weights_sql(terms_table: str, id_col: str) -> str:
    return f"""
    SELECT id AS {id_col}, term, occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM {terms_table} JOIN vocabulary USING (term)"""


PROFILES = f"""{TAG_LINKS_CTE},
tag_texts AS (SELECT book_id, string_agg(tag_name, ' ' ORDER BY link_no) AS tag_text FROM links GROUP BY book_id),
profiles AS (
    SELECT book_id, {_strip_whitespace_sql(f"concat({_strip_whitespace_sql('original_title')}, ' ', tag_text)")} AS text_profile
    FROM books LEFT JOIN tag_texts USING (book_id))"""

_VOCABULARY_CTES = f"{PROFILES}, {_terms('terms', 'profiles', 'book_id', 'text_profile')}, {_vocabulary_cte('books')}"

_SIMILARITY_CTES = f"""{_VOCABULARY_CTES},
weights AS ({_tfidf_weights_sql("terms", "book_id")}),
alike AS (
    SELECT a.book_id,
           (row_number() OVER (PARTITION BY a.book_id
                               ORDER BY round(sum(a.weight * b.weight), 8) DESC, b.book_id))::INT AS rank,
           b.book_id AS similar_book_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.term = b.term AND a.book_id <> b.book_id GROUP BY a.book_id, b.book_id)"""

CONTENT_LISTS = f"""{_SIMILARITY_CTES},
content_votes AS (
    SELECT user_id, similar_book_id AS book_id, avg(similarity) AS score
    FROM train JOIN alike USING (book_id) WHERE rating >= 4 AND rank <= 20
    GROUP BY user_id, similar_book_id HAVING score >= 0.1),
content_lists AS ({top_n_per_user_sql("content_votes ANTI JOIN train USING (user_id, book_id)", 20)})"""

TEXT_PROFILES = f"WITH {PROFILES} SELECT * FROM profiles"

PROFILE_TERM_COUNTS = f"WITH {_VOCABULARY_CTES} SELECT id AS book_id, term, n_words, occurrences FROM terms"

PROFILE_VOCABULARY = f"""
WITH {_VOCABULARY_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, total AS occurrences, n_texts AS n_books, idf
FROM vocabulary
"""

PROFILE_WEIGHTS = f"WITH {_VOCABULARY_CTES} {_tfidf_weights_sql('terms', 'book_id')}"

DESCRIPTION_WEIGHTS = f"""
WITH {_VOCABULARY_CTES}, {_terms("described", "books", "book_id", "description")} {_tfidf_weights_sql("described", "book_id")}
"""

DOCUMENT_WEIGHTS = f"""
WITH {_terms("terms", "documents", "doc_id", "text")}, {_vocabulary_cte("documents")} {_tfidf_weights_sql("terms", "doc_id")}
"""

MOST_SIMILAR_PROFILES = f"WITH {_SIMILARITY_CTES} SELECT * FROM alike WHERE rank <= 10"

SIMILAR_PROFILES_FOR_BATCH_BOOKS = (
    f"{MOST_SIMILAR_PROFILES} AND book_id IN (SELECT book_id FROM new_ratings)"
)

LISTS_BY_CONTENT = f"WITH {SPLIT_CTE}, {CONTENT_LISTS} SELECT * FROM content_lists"

TARGET_USERS_FOR_COLD_BOOKS = f"""
WITH {DEDUPED_CTE}, {_SIMILARITY_CTES},
counts AS (SELECT book_id, count(*) AS n FROM kept GROUP BY book_id),
established AS (SELECT book_id FROM counts WHERE n > (SELECT greatest(1, floor(median(n) / 4)) FROM counts)),
audiences AS (
    SELECT alike.book_id, user_id, sum(similarity) AS score, count(*)::INT AS n_liked
    FROM alike JOIN kept ON kept.book_id = similar_book_id
    WHERE rank <= 20 AND rating >= 4 AND alike.book_id NOT IN (FROM established) GROUP BY ALL)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 8) DESC, user_id))::INT AS rank,
       user_id, score, n_liked
FROM audiences ANTI JOIN kept USING (user_id, book_id) QUALIFY rank <= 20
"""
