WITH loaded AS (
    SELECT * FROM {{ invoice_item_rows }}
    WHERE spec_name IS NULL OR spec_name IN ('invoice_items_scheduled', 'invoice_items_completed')
), pulls AS (
    SELECT tenant_id, spec_name, pulled_at, date_from, date_to,
           min(COLUMNS('(.*)_date$')) AS 'first_\1', max(COLUMNS('(.*)_date$')) AS 'last_\1'
    FROM loaded WHERE pulled_at IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (spec_name, pulled_at, date_from, date_to) FROM loaded AS r
WHERE NOT EXISTS (
    FROM pulls AS p
    WHERE coalesce(r.tenant_id = p.tenant_id, true) AND coalesce(r.pulled_at < p.pulled_at, true) AND (
        p.spec_name = 'invoice_items_scheduled' AND r.scheduled_date BETWEEN first_scheduled AND last_scheduled
        OR p.spec_name = 'invoice_items_completed' AND r.completion_date BETWEEN first_completion AND last_completion
    )
)
