SELECT id, cell['full_name'] AS full_name, cell['username'] AS username, cell['status'] AS status,
       cell['dates.hired']::DATE AS dates_hired, cell['dates.terminated']::DATE AS dates_terminated
FROM {{ loaded_hr_records }} WHERE endpoint = 'employees'
