-- The cells that would not fit their column if their page were loaded into a report's target.
WITH typed_columns(report, target_type, prefix, names) AS (
    VALUES
    ('jobs', 'bigint', '', ['job_id', 'customer_id', 'technician_id']),
    ('jobs', 'timestamp_ntz', '', ['created_date', 'scheduled_date', 'completion_date']),
    ('jobs', 'double', 'jobs_', ['subtotal', 'total', 'payments', 'po_by_bill_costs', 'estimate_sales_subtotal',
        'estimate_sales_installed', 'total_costs', 'total_revenue', 'gross_margin', 'gross_margin_pct']),
    ('invoice_items', 'bigint', '', ['invoice_id', 'job_id', 'material_id']),
    ('invoice_items', 'double', '', ['quantity', 'item_price']),
    ('invoice_items', 'timestamp_ntz', '', ['scheduled_date', 'completion_date']),
    ('estimates', 'bigint', '', ['estimate_id', 'job_id']),
    ('estimates', 'double', '', ['subtotal']),
    ('estimates', 'timestamp_ntz', '', ['creation_date', 'sold_on']),
    ('calls', 'bigint', '', ['customer_id', 'duration_sec']),
    ('calls', 'timestamp_ntz', '', ['call_date']),
    ('audit_trail', 'bigint', '', ['job_id']),
    ('audit_trail', 'timestamp_ntz', '', ['date']),
    ('timesheets', 'bigint', '', ['technician_id', 'job_id']),
    ('timesheets', 'double', '', ['hours']),
    ('timesheets', 'timestamp_ntz', '', ['timesheet_activity_date']),
    ('projects', 'bigint', '', ['job_id']),
    ('projects', 'double', '', ['contract_value']),
    ('dispatch', 'bigint', '', ['month', 'day', 'jobs_dispatched']),
    ('dispatch', 'double', '', ['drive_minutes']),
    ('technician_performance', 'bigint', '', ['technician_id', 'completed_jobs']),
    ('technician_performance', 'double', '', ['completed_revenue', 'close_rate_pct', 'revenue_by_hour'])
)
SELECT page_id, row_no, prefix || column_name AS column_name, report, target_type, cell_value
FROM {{ report_cells }}
JOIN (SELECT report, target_type, prefix, unnest(names) AS column_name FROM typed_columns) USING (column_name)
WHERE CASE target_type WHEN 'bigint' THEN as_bigint IS NULL WHEN 'double' THEN as_double IS NULL
    ELSE as_time IS NULL END
