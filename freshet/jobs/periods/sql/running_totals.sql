-- Exact totals for the five running timeframes that end on each day on which a tenant completed a job.
WITH jobs AS {{ completed_jobs }}, periods AS (
    SELECT tenant_id, unnest(['WTD', 'MTD', 'YTD', 'L30', 'L90']) AS data_timeframe, day AS data_end_date,
           unnest([date_trunc('week', day), date_trunc('month', day), date_trunc('year', day), day - 30,
               day - 90])::DATE
               AS data_start_date
    FROM (SELECT DISTINCT tenant_id, day FROM jobs)
)
SELECT periods.*, count(*) AS completed_jobs, sum(revenue)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT customer_id) AS customers,
       bool_or(day = data_end_date AND customer_id IS NOT NULL) AS ends_with_customer
FROM periods JOIN jobs ON jobs.tenant_id IS NOT DISTINCT
FROM periods.tenant_id AND day BETWEEN data_start_date AND data_end_date
GROUP BY ALL
