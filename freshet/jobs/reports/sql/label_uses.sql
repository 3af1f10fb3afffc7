-- Each label of each distinct page, with its position and its column name.
SELECT *, replace(replace(replace(replace(replace(
    lower(label), ' ', '_'), '-', '_'), '/', '_by_'), '__', '_'), '%', 'pct') AS normalized
FROM (SELECT DISTINCT page_id, unnest(fields).label AS label, generate_subscripts(fields, 1) AS position
    FROM report_pages)
WHERE label IS NOT NULL
