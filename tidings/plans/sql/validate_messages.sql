SELECT msg_partition, msg_offset, id, CASE
    WHEN NOT is_readable THEN 'unreadable'
    WHEN id || title || summary || link || source || published_at || stated_time IS NULL THEN 'missing_field'
    WHEN collected_at IS NULL THEN 'bad_time'
    WHEN id <> md5(title || link) THEN 'wrong_id'
    WHEN length(summary) > 500 THEN 'long_summary'
    ELSE 'ok' END AS status
FROM {{decoded_messages}}
