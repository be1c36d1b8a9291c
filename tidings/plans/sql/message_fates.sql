-- What becomes of each row of a table called scored, when a day of the topic arrives in each batch.
WITH days AS (
    SELECT msg_time::DATE AS day, max(max(collected_at)) OVER (
        ORDER BY msg_time::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_water
    FROM scored GROUP BY msg_time::DATE
)
SELECT scored.*, time_bucket(INTERVAL 5 MINUTE, collected_at) AS window_start, CASE
    WHEN collected_at IS NULL THEN 'no_time'
    WHEN window_start + INTERVAL 15 MINUTE <= high_water OR collected_at < '1970-01-01' THEN 'late'
    WHEN window_start + INTERVAL 15 MINUTE > max(collected_at) OVER () THEN 'open'
    ELSE 'counted' END AS fate
FROM scored JOIN days ON day = msg_time::DATE
