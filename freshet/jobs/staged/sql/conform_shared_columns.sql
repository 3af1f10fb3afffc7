SELECT * EXCLUDE (pulled_at) FROM {{ stored_and_staged_jobs }} WHERE pulled_at IS NOT NULL
