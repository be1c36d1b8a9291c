SELECT time_bucket(INTERVAL 5 MINUTE, collected_at) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, sentiment,
       count(*) AS n_articles, avg(sentiment_score) AS avg_score
FROM {{archived}}
WHERE collected_at IS NOT NULL
GROUP BY window_start, sentiment
