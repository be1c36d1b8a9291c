SELECT id, msg_partition, msg_offset, title, summary, link, source, published_at, collected_at
FROM {{decoded_messages}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset) = 1
