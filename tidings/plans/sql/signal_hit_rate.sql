SELECT source, sentiment, count(*) AS n_signals,
       count(*) FILTER (if(sentiment = 'BULLISH', price_after > price_before, price_after < price_before)) AS n_hits,
       n_hits / n_signals AS hit_rate, avg(price_return) AS avg_return
FROM {{article_price_reaction}}
WHERE sentiment <> 'NEUTRAL' AND source IS NOT NULL AND price_return IS NOT NULL
GROUP BY source, sentiment
