-- The stored invoice lines, and every record that a sound pull could add to them.
SELECT * FROM invoice_items
UNION ALL BY NAME
SELECT tenant_id, spec_name, pulled_at, date_from, date_to, pulled_at AS _etl_update_datetime_utc,
       cell['invoice_id'].as_bigint AS invoice_id, cell['job_id'].as_bigint AS job_id,
       cell['material_id'].as_bigint AS material_id, cell['item_type'].as_text AS item_type,
       cell['quantity'].as_double AS quantity, cell['item_price'].as_double AS item_price,
       cell['scheduled_date'].as_time AS scheduled_date, cell['completion_date'].as_time AS completion_date
FROM {{ report_records }}
WHERE 'invoice_items' NOT IN unfit_for
