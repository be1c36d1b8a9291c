WITH ordered AS (
    SELECT *, count(*) FILTER (error IS NULL) OVER in_time AS n_sound,
           lead(fetched_at) OVER in_time AS next_at
    FROM {{fetches}}
    WINDOW in_time AS (PARTITION BY source ORDER BY fetched_at, poll_id, feed_pos)
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY n_sound) AS outage_no,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS n_failures,
       last(next_at ORDER BY fetched_at, poll_id, feed_pos) AS recovered_at
FROM ordered
WHERE error IS NOT NULL
GROUP BY source, n_sound
