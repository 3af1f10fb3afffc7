SELECT entity_id, entity_id || '.jpg' AS object_name, 'https://assets.example/avatars/' || object_name AS avatar_url,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM avatar_registry JOIN file_contents ON file_id = drive_id
WHERE size_bytes > 0
