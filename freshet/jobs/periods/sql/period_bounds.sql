SELECT job_id, tenant_id, scheduled_date, date_trunc('week', scheduled_date)::DATE AS week_start,
       date_trunc('month', scheduled_date)::DATE AS month_start, last_day(scheduled_date) AS month_end,
       date_trunc('quarter', scheduled_date)::DATE AS quarter_start,
       date_trunc('year', scheduled_date)::DATE AS year_start
FROM service_jobs
