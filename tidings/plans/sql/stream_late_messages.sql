WITH scored AS {{scored_messages}}
SELECT msg_partition, msg_offset, id, title, source, sentiment, sentiment_score, collected_at
FROM {{message_fates}} WHERE fate = 'late'
