SELECT tenant_id, data_timeframe, data_end_date, data_start_date, customers
FROM {{ running_totals }} WHERE ends_with_customer AND data_timeframe IN ('L30', 'L90', 'YTD')
