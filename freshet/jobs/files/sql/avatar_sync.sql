WITH copies AS (
    SELECT entity_id, drive_id, 'https://assets.example/avatars/' || entity_id || '.jpg' AS avatar_url,
           TIMESTAMP '2024-05-16 12:00:00' AS updated_on, sha256(content) AS copied_sha256
    FROM {{ changed_assets }} JOIN file_contents ON file_id = drive_id
    WHERE content IS NOT NULL
)
SELECT * FROM copies
UNION ALL BY NAME
SELECT * REPLACE (timezone('UTC', updated_on) AS updated_on) FROM avatar_registry ANTI JOIN copies USING (entity_id)
