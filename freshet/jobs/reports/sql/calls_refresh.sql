WITH loaded AS (
    SELECT *, cell['call_date'].as_time AS call_date
    FROM {{ report_records }} WHERE spec_name = 'calls' AND 'calls' NOT IN unfit_for
), pulls AS (
    SELECT tenant_id, pulled_at, date_from, date_to, min(call_date) AS low, max(call_date) AS high FROM loaded
    GROUP BY ALL
)
SELECT call_date, cell['direction'].as_text AS direction, cell['call_type'].as_text AS call_type,
       cell['customer_id'].as_bigint AS customer_id, cell['duration_sec'].as_bigint AS duration_sec,
       cell['agent'].as_text AS agent, tenant_id, pulled_at AS _etl_update_datetime_utc
FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p WHERE r.tenant_id = p.tenant_id AND r.pulled_at < p.pulled_at AND call_date BETWEEN low AND high
)
