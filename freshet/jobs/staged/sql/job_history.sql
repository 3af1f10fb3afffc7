WITH marked AS (
    SELECT *, (status, technician_id, scheduled_date, jobs_total) IS DISTINCT FROM
        lag((status, technician_id, scheduled_date, jobs_total)) OVER (PARTITION BY tenant_id, job_id
            ORDER BY pulled_at) AS starts
    FROM {{ job_sightings }}
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY tenant_id, job_id ORDER BY pulled_at))::INT AS version_no FROM marked
)
SELECT tenant_id, job_id, version_no, status, technician_id, scheduled_date, jobs_total, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY tenant_id, job_id ORDER BY version_no) AS valid_to,
       count(*) AS times_seen
FROM numbered GROUP BY tenant_id, job_id, version_no, status, technician_id, scheduled_date, jobs_total
