SELECT job_id, tenant_id, status, technician_id, scheduled_date, completion_date, jobs_total, jobs_payments,
       _etl_update_datetime_utc
FROM {{ stored_and_staged_jobs }} AS r
WHERE NOT EXISTS (
    FROM {{ staged_batches }} AS b
    WHERE coalesce(r.tenant_id = b.tenant_id, true) AND coalesce(r.pulled_at < b.pulled_at, true)
      AND (r.job_id IN ids OR r.scheduled_date::DATE BETWEEN first_day AND last_day)
)
