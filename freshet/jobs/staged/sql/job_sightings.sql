-- One row per job and pull that saw it.
SELECT * FROM job_stage WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, job_id, pulled_at ORDER BY stage_id DESC) = 1
