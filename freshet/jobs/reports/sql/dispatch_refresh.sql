WITH loaded AS (
    SELECT *, cell['month'].as_bigint AS month, cell['day'].as_bigint AS day
    FROM {{ report_records }} WHERE spec_name = 'dispatch' AND 'dispatch' NOT IN unfit_for
), pulls AS (
    SELECT tenant_id, pulled_at, date_from, date_to, list(month) AS months, list(day) AS days FROM loaded GROUP BY ALL
)
SELECT month, day, cell['business_unit'].as_text AS business_unit, cell['jobs_dispatched'].as_bigint AS jobs_dispatched,
       cell['drive_minutes'].as_double AS drive_minutes, tenant_id, pulled_at AS _etl_update_datetime_utc
FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE r.tenant_id = p.tenant_id AND r.pulled_at < p.pulled_at AND r.month IN p.months AND r.day IN p.days
)
