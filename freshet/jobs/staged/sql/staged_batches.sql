-- Each batch with its requested days, its span and its ids.
SELECT tenant_id, pulled_at, min(date_from) AS first_day, max(date_to) AS last_day, min(scheduled_date) AS span_from,
       max(scheduled_date) AS span_to, list(job_id) AS ids, count(*) AS inserted
FROM job_stage GROUP BY ALL
