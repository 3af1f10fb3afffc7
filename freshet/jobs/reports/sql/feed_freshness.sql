WITH pulls AS (
    SELECT *, has_failed OR report IN unfit_for AS is_broken,
           max(pulled_at) FILTER (NOT is_broken) OVER (PARTITION BY tenant_id, spec_name) AS last_good
    FROM {{ report_pulls }} JOIN report_specs USING (spec_name)
    WHERE pulled_at <= '2024-05-16 19:10:00' AND report IN {{ report_names }}
), cadences(cadence, patience) AS (
    VALUES ('15min', INTERVAL 15 MINUTE), ('hourly', INTERVAL 1 HOUR), ('daily', INTERVAL 1 DAY),
           ('weekly', INTERVAL 7 DAY), ('monthly', INTERVAL 31 DAY)
)
SELECT tenant_id, spec_name, cadence, max(pulled_at) AS last_attempt, last_good,
       count(*) FILTER (is_broken AND coalesce(pulled_at > last_good, true)) AS broken_since,
       patience IS NOT NULL AND coalesce(last_good + patience < '2024-05-16 19:10:00', true) AS overdue
FROM pulls LEFT JOIN cadences USING (cadence)
GROUP BY ALL
