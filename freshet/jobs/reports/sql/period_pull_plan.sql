WITH periods(timeframe, first_day, last_day) AS (
    VALUES ('TDY', DATE '2024-05-19', DATE '2024-05-19'), ('YST', '2024-05-18', '2024-05-18'),
           ('WTD', '2024-05-13', '2024-05-18'), ('LWK', '2024-05-06', '2024-05-12'),
           ('MTD', '2024-05-01', '2024-05-18'),
           ('MTH', '2024-04-01', '2024-04-30'), ('L30', '2024-04-18', '2024-05-18'),
           ('L90', '2024-02-18', '2024-05-18'),
           ('YTD', '2024-01-01', '2024-05-18')
), ranges AS (
    SELECT *, (last_day - first_day) // if(allow_slicing AND DATE '2024-05-19' - first_day > 90, 10, 1) AS q,
           unnest(range(10))::INT AS slice_no
    FROM report_specs JOIN periods USING (timeframe)
    JOIN (SELECT DISTINCT spec_name, tenant_id FROM report_pages) USING (spec_name)
)
SELECT spec_name, tenant_id, slice_no, report, cadence, first_day + (slice_no * (q + 1))::INT AS date_from,
       least(date_from + q::INT, last_day) AS date_to
FROM ranges WHERE date_from <= last_day
