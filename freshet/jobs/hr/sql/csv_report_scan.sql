SELECT endpoint, fetched_at, cell['employee_id']::BIGINT AS employee_id, cell['first_name'] AS first_name,
       cell['last_name'] AS last_name, cell['employee_status'] AS employee_status,
       cell['date_hired']::DATE AS date_hired, cell['pay_rate_hourly']::DOUBLE AS pay_rate_hourly,
       cell['work_site'] AS work_site
FROM {{ hr_records }} WHERE endpoint = 'roster'
