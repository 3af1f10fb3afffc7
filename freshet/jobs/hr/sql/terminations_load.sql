SELECT id AS employee_id, cell['termination_date']::DATE AS termination_date, cell['reason'] AS reason,
       cell['rehire']::BOOLEAN AS rehire, cell['notes'] AS notes
FROM {{ loaded_hr_records }} WHERE endpoint = 'terminations'
