WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, collected_at) AS window_start, count(*) AS n_articles,
           avg(sentiment_score) AS avg_score
    FROM {{archived}} WHERE collected_at IS NOT NULL GROUP BY ALL
)
SELECT window_start, n_articles,
       sum(n_articles) OVER (ORDER BY window_start
           RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING)::BIGINT AS n_before,
       72 * n_articles / n_before AS ratio, avg_score
FROM windows
QUALIFY n_articles >= 3 AND 72 * n_articles >= 4 * n_before
