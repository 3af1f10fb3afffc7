SELECT id AS employee_id, cell['first_name'] AS first_name, cell['last_name'] AS last_name, date,
       cell['total_hours']::DOUBLE AS total_hours, cell['num_entries']::BIGINT AS num_entries,
       cell['timesheet_start']::DATE AS timesheet_start, cell['cost_center_1'] AS cost_center_1,
       cell['cost_center_2'] AS cost_center_2, cell['cost_center_3'] AS cost_center_3,
       cell['cost_center_4'] AS cost_center_4, cell['is_pto'] AS is_pto, cell['time_off_name'] AS time_off_name
FROM {{ loaded_hr_records }} WHERE endpoint = 'time_summary'
