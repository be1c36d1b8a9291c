SELECT id, count(*) AS n_messages, count(*) - count(DISTINCT msg_value) AS n_retries,
       count(DISTINCT msg_value) - 1 AS n_resent, count(DISTINCT source) AS n_sources,
       min(msg_time) AS first_arrival, max(msg_time) AS last_arrival
FROM {{decoded_messages}}
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
