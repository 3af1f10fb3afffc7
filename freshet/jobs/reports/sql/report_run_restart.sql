WITH loaded AS (
    SELECT * FROM {{ job_rows }} WHERE spec_name = 'jobs_scheduled'
), pulls AS (
    SELECT tenant_id, pulled_at, date_from, date_to, list(job_id) AS ids,
           min(scheduled_date) AS low, max(scheduled_date) AS high
    FROM loaded GROUP BY ALL
), survivors AS (
    SELECT tenant_id, pulled_at, date_from, date_to, count(*) AS surviving FROM loaded AS r
    WHERE NOT EXISTS (
        FROM pulls AS p
        WHERE r.tenant_id = p.tenant_id AND r.pulled_at < p.pulled_at
          AND (r.job_id IN p.ids OR r.scheduled_date BETWEEN low AND high)
    )
    GROUP BY ALL
)
SELECT tenant_id, pulled_at, date_from, date_to, if(pulled_at < '2024-05-14', 1, 2) AS run_no,
       CASE WHEN has_failed OR 'jobs' IN unfit_for THEN 'broken' WHEN records = 0 THEN 'empty'
           ELSE 'applied' END AS outcome,
       if(outcome = 'applied', records, 0) AS inserted, coalesce(surviving, 0) AS surviving
FROM {{ report_pulls }} LEFT JOIN survivors USING (tenant_id, pulled_at, date_from, date_to)
WHERE spec_name = 'jobs_scheduled'
