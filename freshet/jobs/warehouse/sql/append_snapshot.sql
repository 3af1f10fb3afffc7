SELECT *, unnest(['2024-05-15 14:00:00', '2024-05-16 03:30:00', '2024-05-16 04:30:00'])::TIMESTAMP
       AS _snapshot_timestamp,
       unnest(['2024-05-15', '2024-05-15', '2024-05-16'])::DATE AS _snapshot_report_date,
       'writer-1' AS _snapshot_updated_by
FROM invoice_items WHERE completion_date IS NULL
