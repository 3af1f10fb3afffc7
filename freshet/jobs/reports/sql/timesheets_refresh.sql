WITH loaded AS (
    SELECT *, cell['timesheet_activity_date'].as_time AS worked_at
    FROM {{ report_records }} WHERE spec_name IN ('timesheets', 'timesheets_backfill') AND 'timesheets' NOT IN unfit_for
), pulls AS (
    SELECT tenant_id, spec_name, pulled_at, date_from, date_to, min(worked_at) AS low, max(worked_at) AS high
    FROM loaded GROUP BY ALL
)
SELECT cell['technician_id'].as_bigint AS technician_id, worked_at AS timesheet_activity_date,
       cell['activity'].as_text AS activity, cell['hours'].as_double AS hours, cell['job_id'].as_bigint AS job_id,
       tenant_id, pulled_at AS _etl_update_datetime_utc
FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p WHERE r.tenant_id = p.tenant_id AND r.pulled_at < p.pulled_at AND worked_at BETWEEN low AND high
)
