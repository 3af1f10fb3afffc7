WITH batches AS (
    SELECT * FROM {{ staged_batches }} QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY tenant_id)
), fates AS (
    SELECT scheduled_date, if(EXISTS (
        FROM batches AS b
        WHERE coalesce(r.tenant_id = b.tenant_id, true)
            AND (r.job_id IN ids OR r.scheduled_date BETWEEN span_from AND span_to)
    ), 'removed', 'kept') AS fate
    FROM service_jobs AS r
    UNION ALL
    SELECT scheduled_date, 'added' FROM job_stage SEMI JOIN batches USING (tenant_id, pulled_at)
)
SELECT coalesce(strftime(scheduled_date, '%Y-%m'), 'none') AS scheduled_month,
       count(*) FILTER (fate <> 'added') AS rows_before, count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate <> 'removed') AS rows_after,
       bool_or(fate <> 'kept') AS rewritten
FROM fates GROUP BY ALL
