SELECT symbol, date_diff('hour', hour_start, hour)::INT AS lag_hours, count(*) AS n_pairs,
       if(count(*) >= 3 AND count(DISTINCT avg_score) > 1 AND count(DISTINCT price_return) > 1,
          corr(avg_score, price_return), NULL) AS correlation
FROM {{coin_sentiment}} JOIN {{hourly_returns}} USING (symbol)
WHERE abs(date_diff('hour', hour_start, hour)) <= 6
GROUP BY symbol, lag_hours
