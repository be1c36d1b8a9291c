WITH hourly AS {{coin_sentiment}},
weighted AS (
    SELECT h.symbol, h.hour_start, e.avg_score,
           e.n_articles * pow(0.5, date_diff('hour', e.hour_start, h.hour_start) / 6) AS weight
    FROM hourly h JOIN hourly e ON e.symbol = h.symbol AND e.hour_start <= h.hour_start
)
SELECT symbol, hour_start, sum(weight) AS total_weight, sum(weight * avg_score) / sum(weight) AS decayed_score
FROM weighted
GROUP BY ALL
