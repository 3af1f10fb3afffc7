-- The stored jobs, and every record that a sound pull could add to them.
SELECT * FROM service_jobs
UNION ALL BY NAME
SELECT tenant_id, spec_name, pulled_at, date_from, date_to, pulled_at AS _etl_update_datetime_utc,
       cell['job_id'].as_bigint AS job_id, cell['job_type'].as_text AS job_type, cell['status'].as_text AS status,
       cell['customer_id'].as_bigint AS customer_id, cell['technician_id'].as_bigint AS technician_id,
       cell['created_date'].as_time AS created_date, cell['scheduled_date'].as_time AS scheduled_date,
       cell['completion_date'].as_time AS completion_date, cell['summary'].as_text AS summary,
       cell['days_out'].as_text AS days_out, cell['equipment'].as_text AS equipment,
       cell['subtotal'].as_double AS jobs_subtotal, cell['total'].as_double AS jobs_total,
       cell['payments'].as_double AS jobs_payments, cell['po_by_bill_costs'].as_double AS jobs_po_by_bill_costs,
       cell['estimate_sales_subtotal'].as_double AS jobs_estimate_sales_subtotal,
       cell['estimate_sales_installed'].as_double AS jobs_estimate_sales_installed,
       cell['total_costs'].as_double AS jobs_total_costs, cell['total_revenue'].as_double AS jobs_total_revenue,
       cell['gross_margin'].as_double AS jobs_gross_margin, cell['gross_margin_pct'].as_double AS jobs_gross_margin_pct
FROM {{ report_records }}
WHERE 'jobs' NOT IN unfit_for
