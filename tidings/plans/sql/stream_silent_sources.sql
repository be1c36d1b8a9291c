WITH arrivals AS (SELECT DISTINCT source, msg_time FROM {{decoded_messages}})
SELECT source, msg_time AS silent_since,
       lead(msg_time) OVER (PARTITION BY source ORDER BY msg_time) AS resumed_at
FROM arrivals
WHERE source IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(msg_time) FROM arrivals)) > msg_time + INTERVAL 15 MINUTE
