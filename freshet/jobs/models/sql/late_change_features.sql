SELECT job_id, tenant_id, r.status, greatest(DATE '2024-05-10' - r.scheduled_date::DATE, 0)::INT AS age_days,
       coalesce(r.jobs_payments < r.jobs_total, false) AS unpaid,
       CASE WHEN stage_id IS NOT NULL THEN
           (r.status, r.scheduled_date, r.jobs_payments) IS DISTINCT FROM (s.status, s.scheduled_date, s.jobs_payments)
       END AS changed
FROM service_jobs AS r LEFT JOIN {{ last_staged_jobs }} AS s USING (tenant_id, job_id)
