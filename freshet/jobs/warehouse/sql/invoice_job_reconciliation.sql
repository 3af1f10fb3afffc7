-- Amounts go through text so that they are rounded as they are written, not as binary fractions.
WITH subtotals AS (
    SELECT tenant_id, job_id, coalesce(try_cast(jobs_subtotal::VARCHAR AS DECIMAL(28, 2)), 0) AS job_subtotal
    FROM service_jobs
    QUALIFY row_number() OVER (PARTITION BY tenant_id, job_id ORDER BY _etl_update_datetime_utc DESC,
        job_subtotal DESC) = 1
), totals AS (
    SELECT tenant_id, job_id, count(*) AS item_rows, sum(coalesce(
        try_cast(quantity::VARCHAR AS DECIMAL(19, 2)) * try_cast(item_price::VARCHAR AS DECIMAL(19, 2)), 0
    ))::DECIMAL(28, 4) AS item_total
    FROM invoice_items GROUP BY ALL
)
SELECT tenant_id, job_id,
       CASE WHEN job_subtotal IS NULL THEN 'no_job' WHEN item_total IS NULL THEN 'no_items'
           ELSE 'differs' END AS finding,
       job_subtotal, item_total, coalesce(item_rows, 0) AS item_rows
FROM subtotals FULL JOIN totals USING (tenant_id, job_id)
WHERE tenant_id IS NOT NULL AND job_id IS NOT NULL AND coalesce(abs(job_subtotal - item_total) > 0.01, true)
