WITH days AS (
    SELECT timezone('America/New_York', timezone('UTC', pulled_at))::DATE AS _snapshot_report_date,
           max(pulled_at) AS closed_at
    FROM job_stage GROUP BY ALL
)
SELECT _snapshot_report_date, tenant_id, status, count(*) AS open_rows, min(scheduled_date) AS earliest_scheduled
FROM {{ job_removals }} JOIN days ON coalesce(pulled_at <= closed_at, true)
    AND coalesce(removed_by.pulled_at > closed_at, true)
WHERE status IN ('Scheduled', 'In Progress', 'Hold')
GROUP BY ALL
