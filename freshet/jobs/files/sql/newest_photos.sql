WITH items AS {{ file_listing_scan }}, folders AS (
    SELECT properties_user_id AS user_id, min(id) AS folder_id FROM items WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, folder_id, count(id) OVER (PARTITION BY user_id) AS file_count, id AS photo_id, modified_at
FROM folders LEFT JOIN items ON parent_id = folder_id AND NOT is_folder
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY modified_at DESC NULLS LAST, id) = 1
