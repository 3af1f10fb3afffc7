WITH moves AS (
    SELECT min(file_listing.id) AS id, employees.id AS moved_for
    FROM employees JOIN file_listing ON properties['user_id'] = employees.id::VARCHAR
    WHERE status = 'Terminated' AND 'root-live' IN parents GROUP BY employees.id
)
SELECT DISTINCT id, name, if(moved_for IS NULL, parents[1], 'root-archive') AS parent_id,
       if(moved_for IS NULL, coalesce(len(parents), 0), 1)::INT AS parent_count, moved_for
FROM file_listing LEFT JOIN moves USING (id)
