SELECT id, title, source, sentiment, sentiment_score, make_timestamp(epoch_us(collected_at)) AS collected_at
FROM sentiment_archive
