WITH passes(loaded_by, read_at, first_day, last_day) AS (
    VALUES ('weekly', TIMESTAMP '2024-05-14', DATE '2023-05-14', DATE '2025-05-13'),
           ('lookback', '2024-05-17', '2024-05-02', '2025-05-16')
), pulled AS (
    SELECT * FROM job_stage JOIN passes ON pulled_at < read_at WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loaded_by, tenant_id, job_id ORDER BY pulled_at DESC, stage_id DESC) = 1
        AND scheduled_date::DATE BETWEEN first_day AND last_day
), batches AS (
    SELECT tenant_id, read_at, list(job_id) AS ids, min(scheduled_date) AS low, max(scheduled_date) AS high
    FROM pulled GROUP BY ALL
)
SELECT job_id, tenant_id, status, technician_id, scheduled_date, completion_date, jobs_total, jobs_payments, loaded_by
FROM (SELECT *, 'start' AS loaded_by FROM service_jobs UNION ALL BY NAME SELECT * FROM pulled) AS r
WHERE NOT EXISTS (
    FROM batches AS b
    WHERE coalesce(r.tenant_id = b.tenant_id, true) AND coalesce(r.read_at < b.read_at, true)
      AND (r.job_id IN ids OR r.scheduled_date BETWEEN low AND high)
)
