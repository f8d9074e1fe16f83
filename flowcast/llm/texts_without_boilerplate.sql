WITH lines AS (
    SELECT doc_id, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS site_pages
        FROM documents
    )
),
judged AS (
    SELECT *, bare <> '' AND n_pages >= 5 AND 100 * n_pages > site_pages AS dropped
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages
        FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)
    )
)
SELECT doc_id, source, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
       count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
FROM judged GROUP BY doc_id, source
