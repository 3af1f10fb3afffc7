WITH source AS (
    SELECT * EXCLUDE (stage_id, pulled_at, date_from, date_to, campaign), pulled_at AS _etl_update_datetime_utc
    FROM {{ last_staged_jobs }}
), other_columns AS (
    SELECT * EXCLUDE (status, technician_id, scheduled_date, completion_date, jobs_total, jobs_payments,
        _etl_update_datetime_utc)
    FROM service_jobs
)
SELECT * FROM service_jobs ANTI JOIN source USING (tenant_id, job_id)
UNION ALL BY NAME
SELECT * FROM source LEFT JOIN other_columns USING (tenant_id, job_id)
