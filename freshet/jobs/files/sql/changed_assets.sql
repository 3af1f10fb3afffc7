SELECT id AS entity_id, photo_id AS drive_id, modified_at
FROM (SELECT DISTINCT id FROM employees WHERE status = 'Active')
JOIN {{ newest_photos }} ON user_id = id::VARCHAR
LEFT JOIN avatar_registry AS registry ON registry.entity_id = id
WHERE photo_id IS NOT NULL AND (registry.entity_id IS NULL OR timezone('UTC', updated_on) < modified_at)
