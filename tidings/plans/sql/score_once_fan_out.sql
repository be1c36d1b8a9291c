WITH scored AS (
    SELECT * FROM {{decoded_messages}} JOIN {{score_with_custom_scorer}} USING (msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, id, collected_at, sentiment, sentiment_score, fate,
       nullif(count(*) FILTER (fate = 'counted') OVER alike, 0) AS n_articles,
       avg(sentiment_score) FILTER (fate = 'counted') OVER alike AS avg_score
FROM {{message_fates}}
WINDOW alike AS (PARTITION BY window_start, sentiment)
