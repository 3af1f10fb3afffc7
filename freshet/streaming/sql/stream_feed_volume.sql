SELECT spec_name, time_bucket(INTERVAL 15 MINUTE, pulled_at) AS window_start, count(*) AS page_count,
       count(*) FILTER (fields IS NULL OR data IS NULL) AS failed_pages,
       coalesce(sum(len(data)) FILTER (fields IS NOT NULL), 0)::BIGINT AS record_count
FROM (SELECT DISTINCT ON (page_id) * FROM report_pages)
GROUP BY ALL
