WITH RECURSIVE centers AS (
    SELECT tree, id, min(parent_id) AS parent_id FROM {{ cost_centers_load }} WHERE id IS NOT NULL GROUP BY ALL
), reached(tree, below, id) AS (
    SELECT tree, id, id FROM centers
    UNION
    SELECT tree, below, parent_id FROM reached JOIN centers USING (tree, id)
), assigned AS (
    SELECT id AS employee_id, unnest(cost_centers_info.defaults).value.id AS below FROM employee_details
)
SELECT tree, id, parent_id, count(DISTINCT employee_id) FILTER (below = id) AS direct_employees,
       count(DISTINCT employee_id) AS total_employees
FROM centers JOIN reached USING (tree, id) LEFT JOIN assigned USING (below)
GROUP BY ALL
