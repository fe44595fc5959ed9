"""Independent DuckDB SQL reference queries over ``documents`` for the ``plans`` that don't train a model."""

EXTRACT_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
LOWER_CASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(found) AS n_words, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, {EXTRACT_WORDS_SQL.format(LOWER_CASE_TEXT_SQL)} AS found FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

TEXTS_WITHOUT_RECURRING_LINES_SQL = f"""
WITH lines AS (
    SELECT *, {EXTRACT_WORDS_SQL.format("line")} AS plain,
        [if(regexp_matches(token, '[0-9]'), '<*>', token) FOR token IN plain] AS masked,
        if(list_bool_and([regexp_matches(token, '[0-9]') FOR token IN plain]), plain, masked) AS tokens
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), places AS (
    SELECT hash(tokens) AS shape, len(tokens) AS n_tokens, tokens[:2] AS opening, holders,
        unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT tokens, count(DISTINCT doc_id) AS holders FROM lines GROUP BY 1)
), supported AS (
    SELECT *, sum(holders) OVER (PARTITION BY n_tokens, opening, place, token) AS support FROM places
), frames AS (
    SELECT shape, list(support ORDER BY support DESC)[(7 * count(*) + 9) // 10] AS weakest FROM supported GROUP BY 1
), templates AS (
    SELECT shape, string_agg(if(support >= greatest(5, weakest / 2), token, '<*>'), ' ' ORDER BY place) AS template
    FROM supported JOIN frames USING (shape) WHERE weakest >= 5 GROUP BY 1
), judged AS (
    SELECT *, template IS NOT NULL AND count(DISTINCT doc_id) OVER (PARTITION BY template) >= 5 AS dropped
    FROM lines LEFT JOIN templates ON shape = hash(tokens)
)
SELECT doc_id, count(*) FILTER (dropped) AS n_dropped_lines,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), if(count(line) > 0, '', NULL)) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1
"""
