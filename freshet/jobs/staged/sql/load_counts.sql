SELECT b.tenant_id, b.pulled_at, span_from, span_to, inserted, count(removed_by) AS deleted,
       count(removed_by) FILTER (r.tenant_id IS NULL) AS deleted_without_tenant
FROM {{ staged_batches }} AS b
LEFT JOIN {{ job_removals }} AS r ON removed_by.tenant_id = b.tenant_id AND removed_by.pulled_at = b.pulled_at
GROUP BY ALL
