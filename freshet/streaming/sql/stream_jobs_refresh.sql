SELECT job_id, tenant_id, status, technician_id, scheduled_date, completion_date, jobs_total, jobs_payments,
       _etl_update_datetime_utc
FROM {{ merged_jobs }}
