WITH stored AS {{archived}},
everything AS (
    SELECT collected_at, sentiment, sentiment_score, false AS is_added FROM stored
    UNION ALL
    SELECT collected_at, sentiment, sentiment_score, true
    FROM {{scored_messages}} ANTI JOIN stored USING (id, collected_at)
)
SELECT time_bucket(INTERVAL 5 MINUTE, collected_at) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, sentiment, count(*) AS n_articles,
       avg(sentiment_score) AS avg_score, count(*) FILTER (is_added) AS n_added
FROM everything
WHERE collected_at IS NOT NULL
GROUP BY window_start, sentiment
