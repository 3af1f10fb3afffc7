WITH loaded AS (
    SELECT endpoint, id FROM {{ loaded_hr_records }}
), sizes AS (
    SELECT endpoint, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM loaded GROUP BY ALL
), pulls AS (
    SELECT endpoint, count(*) FILTER (verdict = 'ok') AS applied,
           count(*) FILTER (verdict NOT IN ('ok', 'empty')) AS broken
    FROM {{ hr_pull_validation }} GROUP BY ALL
)
SELECT endpoint AS target, coalesce(row_count, 0) AS row_count, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(applied, 0) AS pulls_applied, coalesce(broken, 0) AS pulls_broken
FROM (SELECT DISTINCT endpoint FROM {{ hr_columns }}) LEFT JOIN sizes USING (endpoint) LEFT JOIN pulls USING (endpoint)
UNION ALL
SELECT 'employees_full', count(*), count(*), 0, 0
FROM employee_details WHERE id IN (SELECT id FROM loaded WHERE endpoint = 'employees')
