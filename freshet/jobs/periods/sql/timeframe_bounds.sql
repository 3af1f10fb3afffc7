WITH days AS (
    SELECT DISTINCT created_date::DATE AS run_date, run_date - 1 AS d, date_trunc('week', run_date)::DATE AS monday,
           date_trunc('month', run_date)::DATE - 1 AS last_month_end
    FROM service_jobs WHERE created_date IS NOT NULL
)
SELECT run_date, unnest(['TDY', 'YST', 'WTD', 'MTD', 'YTD', 'L30', 'L90', 'LWK', 'MTH']) AS data_timeframe,
       unnest([run_date, d, date_trunc('week', d), date_trunc('month', d), date_trunc('year', d), d - 30, d - 90,
           monday - 7, date_trunc('month', last_month_end)])::DATE AS data_start_date,
       unnest([run_date, d, d, d, d, d, d, monday - 1, last_month_end]) AS data_end_date
FROM days
