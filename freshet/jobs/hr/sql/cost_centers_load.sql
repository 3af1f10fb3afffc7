SELECT replace(endpoint, 'cost_centers_', '') AS tree, id, cell['name'] AS name, cell['parent.id']::BIGINT AS parent_id,
       cell['visible']::BOOLEAN AS visible
FROM {{ loaded_hr_records }} WHERE prefix(endpoint, 'cost_centers_')
