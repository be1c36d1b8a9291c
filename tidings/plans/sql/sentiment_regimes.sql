WITH moods AS (
    SELECT *, CASE sign(n_bullish - n_bearish) WHEN 1 THEN 'BULLISH' WHEN -1 THEN 'BEARISH' ELSE 'NEUTRAL' END AS mood
    FROM {{coin_sentiment}}
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hour_start)
              - row_number() OVER (PARTITION BY symbol, mood ORDER BY hour_start) AS island
    FROM moods
)
SELECT symbol, min(hour_start) AS regime_start, max(hour_start) + INTERVAL 1 HOUR AS regime_end, mood,
       lag(mood) OVER (PARTITION BY symbol ORDER BY min(hour_start)) AS previous_mood,
       count(*) AS n_hours, sum(n_articles)::BIGINT AS n_articles
FROM islands
GROUP BY symbol, mood, island
