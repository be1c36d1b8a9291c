WITH marked AS (
    SELECT *, collected_at - lag(collected_at) OVER (PARTITION BY symbol ORDER BY collected_at) AS quiet
    FROM {{coin_mentions}}
), numbered AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 5 MINUTE) OVER (PARTITION BY symbol ORDER BY collected_at) AS burst
    FROM marked
)
SELECT symbol, min(collected_at) AS first_at, max(collected_at) AS last_at, count(*) AS n_articles,
       avg(sentiment_score) AS avg_score
FROM numbered
GROUP BY symbol, burst
