WITH loaded AS (
    SELECT *, to_json(job) AS row_values FROM {{ job_rows }} AS job LEFT JOIN report_specs USING (spec_name)
    WHERE spec_name IS NULL OR report = 'jobs' AND cadence IN ('15min', 'hourly', 'daily', 'weekly')
), pulls AS (
    SELECT tenant_id, spec_name, pulled_at, date_from, date_to, id_col, dates_between_col, key_cols,
           list(row_values ->> id_col) AS ids,
           min(row_values ->> dates_between_col) AS low, max(row_values ->> dates_between_col) AS high,
           flatten(list(list_transform(key_cols, lambda name: name || '=' || (row_values ->> name)))) AS held
    FROM loaded WHERE pulled_at IS NOT NULL
    GROUP BY tenant_id, spec_name, pulled_at, date_from, date_to, id_col, dates_between_col, key_cols
)
SELECT job_id, tenant_id, job_type, status, customer_id, technician_id, created_date, scheduled_date, completion_date,
       summary, days_out, equipment, COLUMNS('^jobs_'), _etl_update_datetime_utc
FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE coalesce(r.tenant_id = p.tenant_id, true) AND coalesce(r.pulled_at < p.pulled_at, true)
      AND ((r.row_values ->> p.id_col) IN ids
        OR (r.row_values ->> p.dates_between_col) BETWEEN low AND high
        OR list_bool_and(list_transform(p.key_cols,
            lambda name: coalesce(name || '=' || (r.row_values ->> name) IN held, false))))
)
