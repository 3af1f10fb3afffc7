SELECT id, column_name,
       coalesce(regexp_full_match(text[:10], '\d{4}-\d\d?-\d\d?') AND year(try_cast(text[:10] AS DATE)) > 0, false)
           AS has_date_prefix,
       CASE WHEN has_date_prefix AND regexp_full_match(text[:19], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           THEN text[:19]::TIMESTAMP END AS parsed
FROM materials
UNPIVOT INCLUDE NULLS (text FOR column_name IN (code, display_name, description, created_on, modified_on, retired_on,
    last_counted))
QUALIFY bool_or(has_date_prefix) OVER (PARTITION BY column_name)
