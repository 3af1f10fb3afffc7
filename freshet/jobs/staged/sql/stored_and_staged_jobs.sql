-- The stored jobs, whose pulled_at is null, and the staged rows as they would be stored.
SELECT * FROM service_jobs
UNION ALL BY NAME
SELECT * EXCLUDE (stage_id, date_from, date_to, campaign), pulled_at AS _etl_update_datetime_utc FROM job_stage
