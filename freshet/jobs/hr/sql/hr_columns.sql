-- The listed columns of each endpoint, by CSV name or JSON path, with their types.
SELECT endpoint, split_part(entry, ':', 1) AS column_name, split_part(entry, ':', 2) AS column_type
FROM (
    SELECT endpoint, unnest(regexp_split_to_array(entries, '\s+')) AS entry
    FROM (
        VALUES
        ('time_summary', 'employee_id:bigint first_name:text last_name:text date:date total_hours:double
            num_entries:bigint timesheet_start:date cost_center_1:text cost_center_2:text cost_center_3:text
            cost_center_4:text is_pto:text time_off_name:text'),
        ('roster', 'employee_id:bigint first_name:text last_name:text employee_status:text date_hired:date
            pay_rate_hourly:double work_site:text'),
        ('terminations', 'employee_id:bigint termination_date:date reason:text rehire:boolean notes:text'),
        ('time_entries', 'set.employee.account_id:bigint set.start_date:date set.end_date:date id:bigint date:date
            type:text start_time:text total:bigint cost_centers:centers'),
        ('employees', 'id:bigint full_name:text username:text status:text dates.hired:date dates.terminated:date'),
        ('job_lookups', 'id:bigint display_name:text category.name:text pay_grades:bigints'),
        ('cost_centers_location', 'id:bigint name:text parent.id:bigint visible:boolean'),
        ('cost_centers_dept', 'id:bigint name:text parent.id:bigint visible:boolean'),
        ('cost_centers_position', 'id:bigint name:text parent.id:bigint visible:boolean')
    ) AS listed(endpoint, entries)
)
