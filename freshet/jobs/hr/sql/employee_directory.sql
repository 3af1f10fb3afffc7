WITH names AS (
    SELECT endpoint, id AS named_id, min(coalesce(cell['display_name'], cell['name'])) AS name
    FROM {{ loaded_hr_records }} GROUP BY ALL
), people AS (
    SELECT id, managers[1].empl_ref.account_id AS manager_id,
           list_filter(cost_centers_info.defaults, lambda center: center.index = 1)[1].value.id AS department_id
    FROM employee_details
)
SELECT id, (SELECT name FROM names WHERE endpoint = 'job_lookups' AND named_id = job_id) AS job_title,
       (SELECT name FROM names WHERE endpoint = 'cost_centers_dept' AND named_id = department_id) AS department,
       manager_id, (SELECT last_name FROM employee_details AS boss WHERE boss.id = manager_id) AS manager_last_name
FROM people LEFT JOIN {{ default_jobs }} USING (id)
