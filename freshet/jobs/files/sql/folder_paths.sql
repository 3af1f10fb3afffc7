WITH RECURSIVE items AS {{ file_listing_scan }}, placed AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'orphan') AS state, id AS top_id, 0 AS depth, name AS full_path
    FROM items WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM items)
    UNION ALL
    SELECT items.id, state, top_id, depth + 1, full_path || '/' || name FROM items JOIN placed ON parent_id = placed.id
)
SELECT id, coalesce(state, 'loop') AS state, top_id, depth, full_path FROM items LEFT JOIN placed USING (id)
