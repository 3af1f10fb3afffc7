WITH loaded AS (
    SELECT * FROM {{ job_rows }}
    WHERE spec_name IS NULL OR spec_name IN ('jobs_scheduled_backfill', 'jobs_created_backfill')
), pulls AS (
    SELECT tenant_id, spec_name, pulled_at, date_from, date_to, list(job_id) AS ids,
           min(COLUMNS('(.*)_date$')) AS 'first_\1', max(COLUMNS('(.*)_date$')) AS 'last_\1'
    FROM loaded WHERE pulled_at IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (spec_name, pulled_at, date_from, date_to) FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE coalesce(r.tenant_id = p.tenant_id, true) AND coalesce(r.pulled_at < p.pulled_at, true) AND (
        r.job_id IN p.ids
        OR p.spec_name = 'jobs_scheduled_backfill' AND r.scheduled_date BETWEEN first_scheduled AND last_scheduled
        OR p.spec_name = 'jobs_created_backfill' AND r.created_date BETWEEN first_created AND last_created
    )
)
