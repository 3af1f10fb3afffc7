SELECT id, date, cell['type'] AS type, cell['start_time'] AS start_time, cell['total']::BIGINT AS total,
       cell['set.start_date']::DATE AS start_date, cell['set.end_date']::DATE AS end_date,
       cell['set.employee.account_id']::BIGINT AS employee_account_id
FROM {{ loaded_hr_records }} WHERE endpoint = 'time_entries'
