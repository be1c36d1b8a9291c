SELECT msg_partition, msg_offset, id, title, summary, link, source, published_at, collected_at
FROM {{decoded_messages}}
