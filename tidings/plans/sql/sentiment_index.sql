WITH timed AS (SELECT * FROM {{archived}} WHERE collected_at IS NOT NULL),
calendar AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 5 MINUTE)) AS window_start
    FROM (SELECT DISTINCT collected_at::DATE::TIMESTAMP AS day FROM timed)
)
SELECT window_start, count(*) FILTER (collected_at >= window_start) AS n_articles,
       count(collected_at) AS n_trailing,
       (count(*) FILTER (sentiment = 'BULLISH') - count(*) FILTER (sentiment = 'BEARISH'))
           / nullif(n_trailing, 0) AS mood_index
FROM calendar LEFT JOIN timed
    ON collected_at >= window_start - INTERVAL 55 MINUTE AND collected_at < window_start + INTERVAL 5 MINUTE
GROUP BY window_start
