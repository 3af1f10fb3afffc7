WITH loaded AS (
    SELECT * FROM {{ invoice_item_rows }} WHERE spec_name IS NULL OR spec_name = 'invoice_items_backfill'
), pulls AS (
    SELECT tenant_id, pulled_at, date_from, date_to, min(scheduled_date) AS low, max(scheduled_date) AS high
    FROM loaded WHERE pulled_at IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (spec_name, pulled_at, date_from, date_to) FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE coalesce(r.tenant_id = p.tenant_id, true) AND coalesce(r.pulled_at < p.pulled_at, true)
      AND r.scheduled_date BETWEEN low AND high
)
