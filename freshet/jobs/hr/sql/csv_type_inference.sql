WITH named AS (
    SELECT *, unnest(list_distinct(names)) AS column_name FROM {{ csv_tables }} WHERE NOT is_unparsable
), cells AS (
    SELECT endpoint, fetched_at, column_name, nullif(replace(unnest(
        list_append(list_transform(lines, lambda line: line[list_position(names, column_name)]), NULL)
    ), chr(10), ''), '') AS text
    FROM named
)
SELECT endpoint, fetched_at, column_name,
       CASE
           WHEN bool_and(regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
           WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
           WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(text) AS filled
FROM cells GROUP BY ALL
