-- Every cell of every distinct page under its column name, with its reading as each type.
WITH pages AS (
    SELECT *, list_transform(fields, lambda f: replace(replace(replace(replace(replace(
        lower(f.label), ' ', '_'), '-', '_'), '/', '_by_'), '__', '_'), '%', 'pct')) AS names
    FROM (SELECT DISTINCT ON (page_id) page_id, fields, data FROM report_pages)
), positions AS (
    SELECT page_id, column_name, min(position) AS position
    FROM (SELECT page_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM pages)
    WHERE column_name IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT page_id, row_no::INT AS row_no, column_name,
           nullif(regexp_replace(record[position], '[\x00\t\n\r]', '', 'g'), '') AS cell_value
    FROM (SELECT page_id, unnest(data) AS record, generate_subscripts(data, 1) AS row_no FROM pages)
    JOIN positions USING (page_id)
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(cell_value, '-?\d+(\.\d+)?') THEN cell_value END AS number,
           try_cast(split_part(ltrim(number, '-'), '.', 1) AS HUGEINT) AS whole,
           rtrim(split_part(number, '.', 2), '0') AS fraction
    FROM cells
    WHERE cell_value IS NOT NULL
)
SELECT page_id, row_no, column_name, cell_value,
       try_cast(number AS DOUBLE) AS as_double,
       try_cast(if(number LIKE '-%', -1, 1) * (whole + (fraction > '5' OR fraction = '5' AND whole % 2 = 1)::INT)
           AS BIGINT) AS as_bigint,
       CASE WHEN cell_value NOT LIKE '0000%' THEN try_cast(regexp_extract(cell_value,
           '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1) AS TIMESTAMP)
       END AS as_time
FROM numbers
