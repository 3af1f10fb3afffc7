SELECT id, nullif(replace(COLUMNS(['code', 'display_name', 'description']), chr(10), ''), ''),
       if(isnan(price), NULL, price) AS price, active, to_json(category_ids)::VARCHAR AS category_ids,
       if(active, 2, 3) AS load_no
FROM materials
