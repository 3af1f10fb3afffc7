SELECT spec_name, column_name, count(*) AS filled, max(length(cell_value))::INT AS max_length,
       count(DISTINCT cell_value) AS distinct_values
FROM {{ report_envelope_scan }}
GROUP BY ALL
