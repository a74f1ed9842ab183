"""Simple DuckDB reference implementations of selected corpus queries, used by the tests."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_MEASURES = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (
    SELECT *, {_WORDS.format("text")} AS words,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM texts),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER five AS passage FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT j) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 5)) AS j FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(_LOWER_ASCII.format("text"))} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle FROM numbered
    WINDOW three AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three = 3 OR i = 1),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(other) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, ruling) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id,
        unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['written', 'path']))
    FROM pages),
urls AS (SELECT page_id, {_LOWER_ASCII.format("written")} AS host, path FROM parts)
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(ruling, if(host = '', 'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
