WITH timed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, collected_at) + INTERVAL 5 MINUTE AS window_end,
           max(collected_at) OVER (ORDER BY msg_time) AS high_water
    FROM {{decoded_messages}} WHERE collected_at IS NOT NULL
), choices AS (SELECT unnest([0, 1, 2, 5, 10, 15, 30, 60, 120, 360]) AS lateness_minutes)
SELECT lateness_minutes, count(window_end) AS n_messages,
       count(*) FILTER (window_end + to_minutes(lateness_minutes) <= high_water) AS n_droppable,
       n_droppable / nullif(n_messages, 0) AS share_droppable
FROM choices LEFT JOIN timed ON true
GROUP BY lateness_minutes
