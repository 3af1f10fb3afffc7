SELECT id, timezone('America/New_York', timezone('UTC', modified_at)) AS local_time, local_time::DATE AS business_date,
       strftime(local_time, '%m/%d/%Y') AS us_date,
       strftime(timezone('America/New_York', timezone('UTC', modified_at - INTERVAL 14 DAY)), '%Y-%m-%d')
           AS lookback_date
FROM {{ file_listing_scan }}
