-- Each row is taken as a JSON object, so that a spec can name the columns that it matches on.
WITH pulled AS (
    SELECT *, json_merge_patch(
        coalesce(to_json(map_from_entries(list_transform(map_entries(cell), lambda c: (c.key, CASE
            WHEN c.key LIKE '%\_id' ESCAPE '\' OR c.key IN ('month', 'day') THEN c.value.as_bigint::VARCHAR
            WHEN c.key LIKE '%date' OR c.key = 'sold_on' THEN c.value.as_time::VARCHAR
            ELSE c.value.as_text END)))), '{}'),
        to_json({'data_timeframe': timeframe, 'data_start_date': date_from, 'data_end_date': date_to})
    ) AS row_values
    FROM {{ report_records }} JOIN report_specs USING (spec_name)
    WHERE cadence <> 'manual' AND report NOT IN unfit_for AND report IN {{ report_names }}
), loaded AS (
    SELECT report, tenant_id, pulled_at, row_values FROM pulled
    UNION ALL SELECT 'jobs', tenant_id, NULL, to_json(service_jobs) FROM service_jobs
    UNION ALL SELECT 'invoice_items', tenant_id, NULL, to_json(invoice_items) FROM invoice_items
), pulls AS (
    SELECT report, tenant_id, spec_name, pulled_at, date_from, date_to, id_col, dates_between_col, key_cols,
           list(row_values ->> id_col) AS ids,
           min(row_values ->> dates_between_col) AS low, max(row_values ->> dates_between_col) AS high,
           flatten(list(list_transform(key_cols, lambda name: name || '=' || (row_values ->> name)))) AS held
    FROM pulled GROUP BY report, tenant_id, spec_name, pulled_at, date_from, date_to, id_col, dates_between_col,
    key_cols
)
SELECT report, tenant_id, count(*) AS row_count, count(*) - count(pulled_at) AS kept_rows,
       max(pulled_at) AS last_pulled_at
FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE r.report = p.report AND coalesce(r.tenant_id = p.tenant_id, true)
        AND coalesce(r.pulled_at < p.pulled_at, true)
      AND ((r.row_values ->> id_col) IN ids
        OR (r.row_values ->> dates_between_col) BETWEEN low AND high
        OR list_bool_and(list_transform(key_cols,
            lambda name: coalesce(name || '=' || (r.row_values ->> name) IN held, false))))
)
GROUP BY ALL
