SELECT job_id, tenant_id, customer_id, completion_date, jobs_total, jobs_payments FROM service_jobs
WHERE status = 'Completed' AND completion_date >= '2024-01-01' AND jobs_payments < jobs_total
