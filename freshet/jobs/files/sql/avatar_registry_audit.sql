SELECT entity_id, drive_id,
       CASE
           WHEN NOT EXISTS (FROM employees WHERE id = entity_id) THEN 'unknown_employee'
           WHEN NOT EXISTS (FROM employees WHERE id = entity_id AND status = 'Active') THEN 'not_active'
           WHEN NOT EXISTS (FROM file_listing WHERE id = drive_id) THEN 'file_gone'
           WHEN NOT EXISTS (
               FROM file_listing AS photo JOIN file_listing AS folder ON folder.id = photo.parents[1]
               WHERE photo.id = drive_id AND folder.properties['user_id'] = entity_id::VARCHAR
           ) THEN 'wrong_folder'
           ELSE 'ok'
       END AS finding
FROM avatar_registry
