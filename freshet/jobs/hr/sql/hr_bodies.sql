-- The distinct responses that belong to pulls, each with the JSON list that holds its records.
SELECT DISTINCT ON (response_id) response_id, endpoint, fetched_at, body, list_name
FROM hr_responses
JOIN (
    VALUES ('time_summary', NULL), ('roster', NULL), ('terminations', NULL), ('time_entries', 'time_entry_sets'),
           ('employees', 'employees'), ('job_lookups', 'items'), ('cost_centers_location', 'cost_centers'),
           ('cost_centers_dept', 'cost_centers'), ('cost_centers_position', 'cost_centers')
) AS endpoints(endpoint, list_name) USING (endpoint)
WHERE http_status = 200
