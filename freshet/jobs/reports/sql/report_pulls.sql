-- Every pull, with whether a page of it failed and the reports whose columns its cells don't fit.
SELECT tenant_id, spec_name, pulled_at, date_from, date_to,
       bool_or(fields IS NULL OR data IS NULL) AS has_failed,
       list_distinct(flatten(list(coalesce(unfit_for, [])))) AS unfit_for,
       coalesce(sum(len(data)), 0)::BIGINT AS records
FROM (SELECT DISTINCT ON (page_id) * FROM report_pages)
LEFT JOIN (SELECT page_id, list(report) AS unfit_for FROM {{ invalid_report_cells }} GROUP BY ALL) USING (page_id)
GROUP BY ALL
