SELECT page_id, row_no, column_name, report, tenant_id, target_type, cell_value
FROM (SELECT DISTINCT page_id, spec_name, tenant_id FROM report_pages)
JOIN report_specs USING (spec_name)
JOIN {{ invalid_report_cells }} USING (page_id, report)
