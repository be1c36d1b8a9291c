WITH scored AS {{scored_messages}}
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, sentiment,
       count(*) AS n_articles, avg(sentiment_score) AS avg_score
FROM {{message_fates}} WHERE fate = 'counted' GROUP BY ALL
