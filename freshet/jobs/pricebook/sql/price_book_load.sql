WITH texts AS (
    SELECT id, nullif(regexp_replace(COLUMNS('code|name|description|_on|counted'), '[\x00\t\n\r]', '', 'g'), '')
    FROM materials JOIN {{ fill_null_ids }} USING (id)
), times AS (
    SELECT id,
           try_cast(regexp_extract(COLUMNS('_on'), '^\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:[0-5]\d|$)') AS TIMESTAMP)
    FROM texts
)
SELECT active, to_json(category_ids)::VARCHAR AS category_ids, texts.code, times.created_on, texts.description,
       texts.display_name, id, texts.last_counted, times.modified_on, if(isnan(price), NULL, price) AS price,
       primary_vendor_id, primary_vendor_vendor_id, texts.primary_vendor_vendor_name, times.retired_on
FROM materials JOIN {{ fill_null_ids }} USING (id) JOIN texts USING (id) JOIN times USING (id)
