WITH stepped AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
    FROM {{decoded_messages}}
)
SELECT msg_partition, count(*) AS n_messages, coalesce(sum(step - 1), 0)::BIGINT AS n_missing_offsets,
       count(*) FILTER (NOT is_readable) AS n_unreadable,
       count(*) FILTER (msg_time > collected_at + INTERVAL 10 MINUTE) AS n_slow,
       max(msg_time) AS last_arrival, count(*) / sum(count(*)) OVER () AS share_of_topic
FROM stepped
GROUP BY msg_partition
