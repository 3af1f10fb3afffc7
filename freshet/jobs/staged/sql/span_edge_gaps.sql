SELECT tenant_id, pulled_at,
       if(span_from IS NULL, NULL, greatest(span_from::DATE - first_day, 0))::INT AS days_before,
       if(span_to IS NULL, NULL, greatest(last_day - span_to::DATE, 0))::INT AS days_after,
       (
           SELECT count(*) FROM service_jobs AS r
           WHERE r.tenant_id = b.tenant_id AND scheduled_date::DATE BETWEEN first_day AND last_day
             AND (scheduled_date BETWEEN span_from AND span_to) IS NOT TRUE AND (job_id IN ids) IS NOT TRUE
       ) AS unconfirmed_rows
FROM {{ staged_batches }} AS b
