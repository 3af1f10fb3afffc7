SELECT id AS entity_id, min(full_name) AS folder_name, 'root-live' AS parent_id, 'application/vnd.folder' AS mime_type,
       id::VARCHAR AS user_id
FROM employees
WHERE status = 'Active' AND NOT EXISTS (FROM file_listing WHERE properties['user_id'] = employees.id::VARCHAR)
GROUP BY id
