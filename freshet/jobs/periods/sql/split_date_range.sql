WITH ranges AS (
    SELECT tenant_id, customer_id, min(scheduled_date)::DATE AS first_day, max(scheduled_date)::DATE AS last_day
    FROM service_jobs GROUP BY ALL
)
SELECT tenant_id, customer_id, slice_no, first_day + slice_no * (q + 1) AS slice_from,
       least(slice_from + q, last_day) AS slice_to
FROM (SELECT *, ((last_day - first_day) // 10)::INT AS q, unnest(range(10))::INT AS slice_no FROM ranges)
WHERE slice_from <= last_day
