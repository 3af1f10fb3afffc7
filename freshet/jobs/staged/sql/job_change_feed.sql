SELECT tenant_id, job_id, status, technician_id, scheduled_date, count(*) FILTER (pulled_at IS NULL) AS rows_before,
       count(*) FILTER (removed_by IS NULL) AS rows_after, rows_after - rows_before AS delta
FROM {{ job_removals }}
GROUP BY tenant_id, job_id, status, technician_id, scheduled_date HAVING delta <> 0
