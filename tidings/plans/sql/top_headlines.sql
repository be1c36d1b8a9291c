SELECT day, sentiment, row_number() OVER (
           PARTITION BY day, sentiment
           ORDER BY if(sentiment = 'BULLISH', -sentiment_score, sentiment_score), collected_at, id
       )::INT AS place,
       id, title, source, sentiment_score
FROM {{compact_archive}}
WHERE sentiment <> 'NEUTRAL'
QUALIFY place <= 10
