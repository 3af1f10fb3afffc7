WITH items AS (
    SELECT *, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3})Z$' AS readable FROM file_listing
)
SELECT DISTINCT id, name, mime_type,
       try_cast(regexp_extract(created_time, readable, 1) AS TIMESTAMP) AS created_at,
       try_cast(regexp_extract(modified_time, readable, 1) AS TIMESTAMP) AS modified_at,
       parents[1] AS parent_id, properties['user_id'] AS properties_user_id, properties['source'] AS properties_source,
       mime_type = 'application/vnd.folder' AS is_folder
FROM items
