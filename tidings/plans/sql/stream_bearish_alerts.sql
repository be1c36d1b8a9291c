WITH sentiment_archive AS {{scored_messages}}
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, collected_at) AS window_start,
       count(DISTINCT id) AS n_articles, count(DISTINCT source) AS n_sources,
       min(sentiment_score) AS worst_score
FROM {{coin_mentions}}
WHERE sentiment = 'BEARISH' AND id IS NOT NULL AND source IS NOT NULL
GROUP BY ALL
HAVING n_articles >= 2 AND n_sources >= 2
