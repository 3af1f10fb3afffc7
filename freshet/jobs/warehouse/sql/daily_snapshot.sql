WITH jobs AS (SELECT job_id, tenant_id, status, technician_id, scheduled_date, jobs_total FROM service_jobs)
SELECT *, TIMESTAMP '2024-05-16 03:30:00' AS _snapshot_timestamp, DATE '2024-05-15' AS _snapshot_report_date,
       'writer-2' AS _snapshot_updated_by
FROM jobs WHERE status = 'Scheduled' AND technician_id IS NOT NULL
UNION ALL
SELECT *, TIMESTAMP '2024-05-16 04:30:00', DATE '2024-05-16', 'writer-3' FROM jobs
