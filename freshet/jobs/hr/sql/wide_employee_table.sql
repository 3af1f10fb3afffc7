SELECT id, nullif(replace(first_name, chr(10), ''), '') AS first_name,
       nullif(replace(last_name, chr(10), ''), '') AS last_name,
       CASE WHEN photo_href <> '' THEN 'https://assets.example/avatars/' || id || '.jpg' END AS photo_href,
       nullif(replace(address.street, chr(10), ''), '') AS address_street,
       nullif(replace(address.city, chr(10), ''), '') AS address_city, job_id,
       cost_centers_info.defaults[1].value.id AS cost_center_1, cost_centers_info.defaults[2].value.id AS cost_center_2,
       cost_centers_info.defaults[3].value.id AS cost_center_3, cost_centers_info.defaults[4].value.id AS cost_center_4,
       managers[1].empl_ref.account_id AS manager_1_id, managers[2].empl_ref.account_id AS manager_2_id
FROM employee_details LEFT JOIN {{ default_jobs }} USING (id)
WHERE id IN (SELECT id FROM employees)
