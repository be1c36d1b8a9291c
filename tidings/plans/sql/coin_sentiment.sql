SELECT symbol, date_trunc('hour', collected_at) AS hour_start, count(*) AS n_articles,
       count(*) FILTER (sentiment = 'BULLISH') AS n_bullish,
       count(*) FILTER (sentiment = 'BEARISH') AS n_bearish, avg(sentiment_score) AS avg_score
FROM {{coin_mentions}}
GROUP BY ALL
