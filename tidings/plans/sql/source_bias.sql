WITH compared AS (
    SELECT *, sentiment_score::DOUBLE - avg(sentiment_score) OVER (
        PARTITION BY date_trunc('hour', collected_at) ORDER BY source
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS excess
    FROM {{archived}} WHERE source IS NOT NULL AND collected_at IS NOT NULL
)
SELECT source, count(*) AS n_articles, avg(sentiment_score) AS avg_score,
       count(excess) AS n_compared, avg(excess) AS bias
FROM compared
GROUP BY source
