WITH periods(data_timeframe, data_start_date, data_end_date) AS (
    VALUES ('TDY', DATE '2024-05-09', DATE '2024-05-09'), ('YST', '2024-05-08', '2024-05-08'),
           ('WTD', '2024-05-06', '2024-05-08'), ('LWK', '2024-04-29', '2024-05-05'),
           ('MTD', '2024-05-01', '2024-05-08'),
           ('MTH', '2024-04-01', '2024-04-30'), ('L30', '2024-04-08', '2024-05-08'),
           ('L90', '2024-02-08', '2024-05-08'),
           ('YTD', '2024-01-01', '2024-05-08')
)
SELECT data_timeframe, tenant_id, technician_id, data_start_date, data_end_date, count(*) AS completed_jobs,
       count(DISTINCT customer_id) AS customers, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM {{ completed_jobs }} JOIN periods ON day BETWEEN data_start_date AND data_end_date
GROUP BY ALL
