SELECT id, cell['display_name'] AS display_name, cell['category.name'] AS category_name,
       cell['pay_grades'] AS pay_grades
FROM {{ loaded_hr_records }} WHERE endpoint = 'job_lookups'
