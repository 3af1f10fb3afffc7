SELECT entity_id, folder_id, item.id, name, mime_type, item.modified_at
FROM (SELECT DISTINCT id AS entity_id FROM employees)
JOIN {{ newest_photos }} ON user_id = entity_id::VARCHAR
JOIN {{ file_listing_scan }} AS item ON parent_id = folder_id
