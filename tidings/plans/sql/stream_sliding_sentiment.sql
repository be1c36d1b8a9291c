WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, collected_at) - to_minutes(unnest(range(0, 30, 5))) AS window_start
    FROM {{coin_mentions}}
)
SELECT symbol, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS n_articles,
       count(*) FILTER (sentiment = 'BULLISH') - count(*) FILTER (sentiment = 'BEARISH') AS net_bullish,
       avg(sentiment_score) AS avg_score
FROM placed
GROUP BY symbol, window_start
