SELECT id, 'cost_center_' || position AS column_name, centers[position].value.id AS cost_center_id
FROM (
    SELECT id, cost_centers_info.defaults AS centers,
           unnest(generate_series(1, (SELECT max(len(cost_centers_info.defaults)) FROM employee_details))) AS position
    FROM employee_details
)
