SELECT page_id, row_no, column_name, spec_name, cell_value
FROM {{ report_cells }} JOIN (SELECT DISTINCT page_id, spec_name FROM report_pages) USING (page_id)
