SELECT tenant_id, job_id, status, scheduled_date, completion_date, jobs_total, _etl_update_datetime_utc,
       count(*) OVER (PARTITION BY tenant_id, job_id) AS copies
FROM service_jobs WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, job_id
    ORDER BY _etl_update_datetime_utc DESC, completion_date DESC NULLS LAST, scheduled_date DESC NULLS LAST,
             status DESC NULLS LAST, jobs_total DESC NULLS LAST
) = 1
