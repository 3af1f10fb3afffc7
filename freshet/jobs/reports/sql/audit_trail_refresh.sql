WITH loaded AS (
    SELECT *, cell['date'].as_time AS date
    FROM {{ report_records }} WHERE spec_name = 'audit_trail' AND 'audit_trail' NOT IN unfit_for
), pulls AS (
    SELECT tenant_id, pulled_at, date_from, date_to, min(date) AS low, max(date) AS high FROM loaded GROUP BY ALL
)
SELECT date, cell['action_type'].as_text AS action_type, cell['performed_by'].as_text AS performed_by,
       cell['details'].as_text AS details, cell['job_id'].as_bigint AS job_id,
       tenant_id, pulled_at AS _etl_update_datetime_utc
FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p WHERE r.tenant_id = p.tenant_id AND r.pulled_at < p.pulled_at AND date BETWEEN low AND high
)
