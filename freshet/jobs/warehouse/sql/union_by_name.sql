SELECT 'service_jobs' AS origin, * FROM service_jobs
UNION ALL BY NAME
SELECT 'job_stage' AS origin, * FROM job_stage
