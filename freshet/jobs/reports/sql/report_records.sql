-- The records of the pulls without a failed page, each with a map from column name to cell.
SELECT tenant_id, spec_name, pulled_at, date_from, date_to, unfit_for, cell
FROM (
    SELECT * EXCLUDE (fields, data), generate_subscripts(data, 1) AS row_no
    FROM (SELECT DISTINCT ON (page_id) * FROM report_pages)
)
JOIN {{ report_pulls }} USING (tenant_id, spec_name, pulled_at, date_from, date_to)
LEFT JOIN (
    SELECT page_id, row_no, map_from_entries(list((column_name,
        {'as_text': cell_value, 'as_bigint': as_bigint, 'as_double': as_double, 'as_time': as_time}))) AS cell
    FROM {{ report_cells }}
    GROUP BY ALL
) USING (page_id, row_no)
WHERE NOT has_failed
