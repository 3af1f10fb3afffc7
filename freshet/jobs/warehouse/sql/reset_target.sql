SELECT * FROM job_stage QUALIFY pulled_at::DATE = max(pulled_at::DATE) OVER ()
