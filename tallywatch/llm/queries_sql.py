"""DuckDB SQL reference implementations of the corpus queries, used to verify them in tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
      FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""

TEXT_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != ''))
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place,
           count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS pages,
           content != '' AND pages >= 3 AND pages / site_pages > 0.05 AS is_boilerplate
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
       count(line) AS n_lines, count(line) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source
"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
           AND 2 * len(regexp_extract_all(whole, '\p{{Lu}}')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
