SELECT job_id, tenant_id, job_type, status, greatest(scheduled_date::DATE - created_date::DATE, 0)::INT AS lead_days,
       coalesce(status IN ('Completed', 'Canceled') AND created_date < '2024-03-01', false) AS is_training
FROM service_jobs
