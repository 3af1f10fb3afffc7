SELECT * EXCLUDE (pulled_at, removed_by) FROM {{ job_removals }} WHERE removed_by IS NULL
