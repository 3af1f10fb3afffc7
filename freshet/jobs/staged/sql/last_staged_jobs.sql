-- The row of each job that was pulled and then staged last.
SELECT * FROM job_stage WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, job_id ORDER BY pulled_at DESC, stage_id DESC) = 1
