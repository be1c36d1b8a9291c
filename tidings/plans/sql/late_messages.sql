SELECT msg_partition, msg_offset, id, collected_at,
       max(collected_at) OVER (ORDER BY msg_time) AS high_water,
       time_bucket(INTERVAL 5 MINUTE, collected_at) + INTERVAL 15 MINUTE <= high_water AS droppable
FROM {{decoded_messages}}
WHERE collected_at IS NOT NULL
QUALIFY collected_at + INTERVAL 10 MINUTE < high_water
