WITH latest AS (
    SELECT endpoint, cell['date']::DATE AS work_date, cell,
           coalesce(cell['employee_id'], cell['set.employee.account_id'])::BIGINT AS employee_id
    FROM {{ hr_records }} WHERE endpoint IN ('time_summary', 'time_entries')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY endpoint)
), spans AS (
    SELECT endpoint, min(work_date) AS low, max(work_date) AS high FROM latest GROUP BY ALL
)
SELECT employee_id, work_date,
       sum(coalesce(cell['total_hours']::DOUBLE, 0)) FILTER (endpoint = 'time_summary') AS summary_hours,
       sum(coalesce(cell['total']::BIGINT, 0)) FILTER (endpoint = 'time_entries') / 3600000 AS entry_hours
FROM latest
WHERE employee_id IS NOT NULL AND (SELECT count(*) FROM spans WHERE work_date BETWEEN low AND high) = 2
GROUP BY ALL
HAVING coalesce(round(abs(summary_hours - entry_hours), 9) > 0.01, true)
