-- The value of every listed column in every record, as text that casts to its type, and whether it fits.
WITH csv_cells AS (
    SELECT *, nullif(replace(line[list_position(names, column_name)], chr(10), ''), '') AS text,
           regexp_full_match(text, '-?\d+(\.\d+)?') AS is_number
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
        FROM {{ csv_tables }})
    JOIN {{ hr_columns }} USING (endpoint)
), elements AS (
    SELECT response_id, endpoint, unnest(json_extract(try_cast(body AS JSON), '$.' || list_name)::JSON[]) AS element
    FROM {{ hr_bodies }} WHERE json_type(try_cast(body AS JSON), '$.' || list_name) = 'ARRAY'
), json_records AS (
    SELECT response_id, endpoint, element AS record, NULL AS entry_set, true AS is_record
    FROM elements WHERE endpoint <> 'time_entries'
    UNION ALL
    SELECT response_id, endpoint, unnest(json_extract(element, '$.time_entries[*]')), element, true
    FROM elements WHERE endpoint = 'time_entries'
    UNION ALL
    SELECT response_id, endpoint, NULL, element, false FROM elements WHERE endpoint = 'time_entries'
), json_cells AS (
    SELECT *, if(prefix(column_name, 'set.'), json_extract(entry_set, '$' || column_name[4:]),
                 json_extract(record, '$.' || column_name)) AS member,
           coalesce(json_type(member), 'NULL') AS kind, member ->> '$' AS text
    FROM (SELECT *, if(is_record, row_number() OVER (), NULL) AS row_no FROM json_records)
    JOIN {{ hr_columns }} USING (endpoint)
)
SELECT response_id, row_no, column_name,
       CASE column_type
           WHEN 'text' THEN text
           WHEN 'double' THEN if(is_number, text, NULL)
           WHEN 'bigint' THEN if(is_number, try_cast(if(contains(text, '.'),
               round_even(try_cast(text AS DECIMAL(38, 18)), 0)::VARCHAR, text) AS BIGINT)::VARCHAR, NULL)
           WHEN 'boolean' THEN if(lower(text) IN ('true', 'false'), text, NULL)
           WHEN 'date' THEN if(regexp_full_match(text, '\d\d/\d\d/\d{4}'),
               try_strptime(text, '%m/%d/%Y')::DATE::VARCHAR, NULL)
       END AS cell_value,
       text IS NULL OR cell_value IS NOT NULL AS fits
FROM csv_cells
UNION ALL
SELECT response_id, row_no, column_name, nullif(replace(text, chr(10), ''), ''),
       kind = 'NULL' OR CASE column_type
           WHEN 'text' THEN kind = 'VARCHAR'
           WHEN 'bigint' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN 'boolean' THEN kind = 'BOOLEAN'
           WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
           WHEN 'bigints' THEN kind = 'ARRAY' AND regexp_full_match(text, '\[((-?\d+|null),?)*\]')
           WHEN 'centers' THEN kind = 'ARRAY' AND NOT regexp_matches(text, '"(index|id)":([^-0-9n]|-?\d+[.e])')
       END
FROM json_cells
