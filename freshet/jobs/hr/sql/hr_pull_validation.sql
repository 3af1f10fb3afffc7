WITH headers AS (
    SELECT response_id, is_unparsable, bool_or(column_name NOT IN names) AS lacks_column
    FROM {{ csv_tables }} JOIN {{ hr_columns }} USING (endpoint) GROUP BY ALL
), contents AS (
    SELECT response_id, bool_and(fits) AS fits, count(DISTINCT row_no) AS records FROM {{ hr_cells }} GROUP BY ALL
)
SELECT endpoint, fetched_at, count(*) AS responses,
       CASE
           WHEN bool_or(coalesce(is_unparsable,
               json_type(try_cast(body AS JSON), '$.' || list_name) IS DISTINCT FROM 'ARRAY'))
               THEN 'unparsable'
           WHEN bool_or(lacks_column) THEN 'missing_column'
           WHEN NOT bool_and(fits) THEN 'bad_value'
           WHEN sum(records) > 0 THEN 'ok'
           ELSE 'empty'
       END AS verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN coalesce(sum(records), 0)::BIGINT END AS record_count
FROM {{ hr_bodies }} LEFT JOIN headers USING (response_id) LEFT JOIN contents USING (response_id)
GROUP BY endpoint, fetched_at
