SELECT tenant_id, job_id,
       if(EXISTS (FROM service_jobs AS r WHERE r.tenant_id = s.tenant_id AND r.job_id = s.job_id), 'stale', 'missing')
           AS finding,
       (DATE '2024-05-15' - scheduled_date::DATE)::INT AS days_back
FROM {{ last_staged_jobs }} AS s
WHERE scheduled_date < '2024-05-01' AND NOT EXISTS (
    FROM service_jobs AS r
    WHERE r.tenant_id = s.tenant_id AND r.job_id = s.job_id
      AND (r.status, r.scheduled_date, r.jobs_total, r.jobs_payments)
          IS NOT DISTINCT FROM (s.status, s.scheduled_date, s.jobs_total, s.jobs_payments)
)
