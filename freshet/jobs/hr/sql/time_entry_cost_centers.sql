SELECT fetched_at, cell['set.employee.account_id']::BIGINT AS employee_account_id, cell['id']::BIGINT AS entry_id,
       cell['date']::DATE AS entry_date, (center ->> '$.index')::INT AS cost_center_index,
       (center ->> '$.value.id')::BIGINT AS cost_center_id
FROM (SELECT *, unnest(json_extract(cell['cost_centers'], '$[*]')) AS center FROM {{ hr_records }}
    WHERE endpoint = 'time_entries')
