-- The completed jobs by day, with their revenue rounded as it is written.
SELECT tenant_id, technician_id, customer_id, completion_date::DATE AS day,
       coalesce(try_cast(jobs_total_revenue::VARCHAR AS DECIMAL(28, 2)), 0) AS revenue
FROM service_jobs WHERE completion_date IS NOT NULL
