SELECT * FROM job_stage QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY tenant_id)
