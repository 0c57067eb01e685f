"""DuckDB SQL reference implementations for a subset of the text jobs."""

EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BOILERPLATE_REMOVAL_SQL = """
WITH lines AS (
    SELECT doc_id, source, md5(text) AS page, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), contents AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), counted AS (
    SELECT *,
        count(DISTINCT page) OVER (PARTITION BY source, content) AS n_pages,
        count(DISTINCT page) OVER (PARTITION BY source) AS site_pages
    FROM contents
), judged AS (
    SELECT *, content <> '' AND n_pages >= 5 AND n_pages / site_pages > 0.01::DOUBLE AS dropped FROM counted
)
SELECT d.doc_id, d.source, count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    CASE WHEN n_lines > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
), doc_windows AS (
    SELECT doc_id, size, unnest(starts) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts
          FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0))
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(if(len(words) < 100, 'A', ''), if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content), 'C', ''),
            if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')) AS failed
    FROM docs
), kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, coalesce([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])][1], 6) AS gone_at
    FROM kinds, orders
), steps AS (
    SELECT part, filter_order, step::INT AS step, sum(if(gone_at > step, n, 0))::BIGINT AS kept,
        sum(if(gone_at = step, n, 0))::BIGINT AS removed,
        sum(if(gone_at < step AND contains(failed, filter_order[step]), n, 0))::BIGINT AS redundant,
        sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(gone_at = step AND good, n, 0))::BIGINT AS good_lost,
        sum(if(gone_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates, range(1, 6) AS each(step) GROUP BY part, filter_order, each.step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS filter
FROM steps
"""

MINHASH_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT own, other
    FROM (SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM docs UNION SELECT doc_id, other FROM reachable JOIN links ON own = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
