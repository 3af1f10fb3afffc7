-- The records that are left in each endpoint's target after all pulls.
WITH records AS (
    SELECT *, coalesce(cell['employee_id'], cell['id'])::BIGINT AS id, cell['date']::DATE AS date FROM {{ hr_records }}
), spans AS (
    SELECT fetched_at, min(date) AS low, max(date) AS high FROM records WHERE endpoint = 'time_summary' GROUP BY ALL
)
SELECT * FROM records WHERE endpoint <> 'time_summary'
QUALIFY id IS NULL OR fetched_at = max(fetched_at) OVER (PARTITION BY endpoint, id)
UNION ALL
SELECT * FROM records AS r
WHERE endpoint = 'time_summary' AND NOT EXISTS (FROM spans AS s
    WHERE r.fetched_at < s.fetched_at AND date BETWEEN low AND high)
