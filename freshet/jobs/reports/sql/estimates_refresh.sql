WITH loaded AS (
    SELECT cell['estimate_id'].as_bigint AS estimate_id, cell['job_id'].as_bigint AS job_id,
           cell['estimate_name'].as_text AS estimate_name, cell['estimate_status'].as_text AS estimate_status,
           cell['creation_date'].as_time AS creation_date, cell['sold_on'].as_time AS sold_on,
           cell['subtotal'].as_double AS subtotal, tenant_id, pulled_at, spec_name, date_from, date_to
    FROM {{ report_records }}
    WHERE spec_name IN ('estimates_sold', 'estimates_sold_backfill', 'estimates_created_backfill')
      AND 'estimates' NOT IN unfit_for
), pulls AS (
    SELECT tenant_id, pulled_at, spec_name = 'estimates_created_backfill' AS by_creation, list(estimate_id) AS ids,
           if(by_creation, min(creation_date), min(sold_on)) AS low,
           if(by_creation, max(creation_date), max(sold_on)) AS high
    FROM loaded GROUP BY tenant_id, pulled_at, spec_name, date_from, date_to
)
SELECT * EXCLUDE (pulled_at, spec_name, date_from, date_to), pulled_at AS _etl_update_datetime_utc FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE r.tenant_id = p.tenant_id AND r.pulled_at < p.pulled_at
      AND (r.estimate_id IN p.ids OR if(by_creation, r.creation_date, r.sold_on) BETWEEN low AND high)
)
