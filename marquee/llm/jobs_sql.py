"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

WITHOUT_BOILERPLATE = """
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS n_pages,
           string_split(text, chr(10)) AS parts
    FROM documents),
split AS (
    SELECT page, source, n_pages, unnest(parts) AS raw, generate_subscripts(parts, 1) AS place
    FROM numbered),
lines AS (SELECT *, trim(raw, ' ' || chr(9) || chr(13)) AS line FROM split),
counted AS (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, line) AS n FROM lines),
judged AS (SELECT *, line <> '' AND n >= 5 AND n / n_pages > 0.02 AS dropped FROM counted),
cleaned AS (
    SELECT page, count(*) FILTER (dropped) AS n_dropped,
           coalesce(string_agg(raw, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY page)
SELECT doc_id, cleaned.text, lang, source, n_chars, coalesce(n_dropped, 0)::INT AS dropped_lines
FROM numbered LEFT JOIN cleaned USING (page)"""
