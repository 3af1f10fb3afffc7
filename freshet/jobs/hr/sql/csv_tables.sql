-- Each CSV body as its column names and its lines of unquoted fields.
WITH bodies AS (
    SELECT *, body || chr(10) AS text, if(endpoint = 'terminations', '', ' ') AS pad,
           regexp_extract_all(text, if(pad = '', '', ' *') || '("([^"]|"")*"?)?[^,\n]*[,\n]') AS tokens
    FROM {{ hr_bodies }} WHERE list_name IS NULL
), tokens AS (
    SELECT *, regexp_replace(ltrim(token, pad), '(,|\r?\n)$', '') AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY response_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM (SELECT response_id, pad, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM bodies)
), lines AS (
    SELECT response_id, line_no, bool_or(regexp_full_match(field, '"([^"]|"")*')) AS has_open_quote,
           list(if(prefix(field, '"'),
               replace(regexp_extract(field, '^"(([^"]|"")*)"', 1), '""', '"') || regexp_replace(field, '^"([^"]|"")*"',
                   ''),
               field) ORDER BY token_no) AS fields
    FROM tokens GROUP BY ALL HAVING bool_or(regexp_matches(token, '\S'))
), tables AS (
    SELECT response_id, list(fields ORDER BY line_no) AS lines,
           bool_or(has_open_quote) OR max(len(fields)) > arg_min(len(fields), line_no) AS is_malformed
    FROM lines GROUP BY ALL
)
SELECT response_id, endpoint, fetched_at, body IS NULL OR coalesce(is_malformed, false) AS is_unparsable,
       list_transform(coalesce(lines[1], []), lambda title:
           translate(lower(regexp_replace(title, '^[[:space:]]+|[[:space:]]+$', '', 'g')), ' ()', '_')) AS names,
       lines[2:] AS lines
FROM bodies LEFT JOIN tables USING (response_id)
