SELECT (row_number() OVER (ORDER BY pulled_at DESC, stage_id DESC))::INT AS row_rank, stage_id, tenant_id, pulled_at,
       job_id, status
FROM job_stage QUALIFY row_rank <= 5
