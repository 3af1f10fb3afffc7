-- The records of the sound pulls, each with a map from column to value.
SELECT endpoint, fetched_at, map_from_entries(list((column_name, cell_value))) AS cell
FROM {{ hr_cells }} JOIN {{ hr_bodies }} USING (response_id) JOIN {{ hr_pull_validation }} USING (endpoint, fetched_at)
WHERE verdict = 'ok' AND row_no IS NOT NULL
GROUP BY endpoint, fetched_at, response_id, row_no
