WITH ranges AS (
    SELECT *, DATE '2024-05-18' + from_offset AS first_day, DATE '2024-05-18' + to_offset AS last_day,
           (last_day - first_day) // if(allow_slicing AND DATE '2024-05-19' - first_day > 90, 10, 1) AS q,
           unnest(range(10))::INT AS slice_no
    FROM report_specs JOIN (SELECT DISTINCT spec_name, tenant_id FROM report_pages) USING (spec_name)
    WHERE from_offset <= to_offset
)
SELECT spec_name, tenant_id, slice_no, report, cadence, first_day + (slice_no * (q + 1))::INT AS date_from,
       least(date_from + q::INT, last_day) AS date_to
FROM ranges WHERE date_from <= last_day
