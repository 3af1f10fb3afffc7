SELECT label, normalized, translate(lower(trimmed), ' ()', '_') AS cleaned, replace(trimmed, '.', '_') AS undotted,
       lower(trimmed) AS trimmed_lower, count(DISTINCT page_id) AS page_count, bool_or(namesakes > 1) AS collides
FROM (
    SELECT *, regexp_replace(label, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
           count(*) OVER (PARTITION BY page_id, normalized) AS namesakes
    FROM {{ label_uses }}
)
GROUP BY ALL
