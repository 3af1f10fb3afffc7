SELECT job_id, tenant_id, status, technician_id, scheduled_date, completion_date, jobs_total, jobs_payments,
       _etl_update_datetime_utc
FROM {{ stored_and_staged_jobs }} AS r
WHERE NOT EXISTS (
    FROM job_stage AS b WHERE r.tenant_id = b.tenant_id AND r.job_id = b.job_id
        AND coalesce(r.pulled_at < b.pulled_at, true)
)
