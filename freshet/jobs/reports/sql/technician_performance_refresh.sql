SELECT cell['technician_id'].as_bigint AS technician_id, cell['completed_jobs'].as_bigint AS completed_jobs,
       cell['completed_revenue'].as_double AS completed_revenue, cell['close_rate_pct'].as_double AS close_rate_pct,
       cell['revenue_by_hour'].as_double AS revenue_by_hour, timeframe AS data_timeframe,
       date_from AS data_start_date, date_to AS data_end_date, tenant_id, pulled_at AS _etl_update_datetime_utc
FROM {{ report_records }} JOIN report_specs USING (spec_name)
WHERE report = 'technician_performance' AND report NOT IN unfit_for
QUALIFY timeframe IS NULL OR pulled_at = max(pulled_at) OVER (PARTITION BY tenant_id, timeframe, date_from, date_to)
