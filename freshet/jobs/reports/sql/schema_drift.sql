WITH sets AS (
    SELECT tenant_id, spec_name, pulled_at, list_distinct(list(normalized)) AS names
    FROM report_pages LEFT JOIN {{ label_uses }} USING (page_id)
    WHERE fields IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, lag(names) OVER earlier AS previous_names, lag(pulled_at) OVER earlier AS previous_pulled_at
    FROM sets WINDOW earlier AS (PARTITION BY tenant_id, spec_name ORDER BY pulled_at)
)
SELECT tenant_id, spec_name, pulled_at, column_name, if(column_name IN names, 'added', 'dropped') AS change,
       previous_pulled_at
FROM (SELECT *, unnest(list_distinct(names || previous_names)) AS column_name FROM pairs)
WHERE (column_name IN names) <> (column_name IN previous_names)
