-- The age in days of every change that a pull brought to a job.
SELECT tenant_id, pulled_at::DATE - (lag(scheduled_date) OVER pulls)::DATE AS age
FROM {{ job_sightings }}
WINDOW pulls AS (PARTITION BY tenant_id, job_id ORDER BY pulled_at)
QUALIFY age IS NOT NULL AND (status, scheduled_date, jobs_total, jobs_payments)
    IS DISTINCT FROM lag((status, scheduled_date, jobs_total, jobs_payments)) OVER pulls
