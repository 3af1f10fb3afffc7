-- Every stored and staged row with the first batch that removes it by span or id, if any does.
SELECT *, (
    SELECT min({'pulled_at': b.pulled_at, 'tenant_id': b.tenant_id}) FROM {{ staged_batches }} AS b
    WHERE coalesce(r.tenant_id = b.tenant_id, true) AND coalesce(r.pulled_at < b.pulled_at, true)
      AND (r.job_id IN ids OR r.scheduled_date BETWEEN span_from AND span_to)
) AS removed_by
FROM {{ stored_and_staged_jobs }} AS r
