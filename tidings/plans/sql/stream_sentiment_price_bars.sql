WITH news AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, collected_at) AS window_start, count(*) AS n,
           avg(sentiment_score) AS avg_score
    FROM {{coin_mentions}} GROUP BY ALL
), bars AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, tick_time) AS window_start, count(*) AS n,
           first(price ORDER BY tick_time, tick_id) AS open_price,
           last(price ORDER BY tick_time, tick_id) AS close_price
    FROM {{valid_ticks}} GROUP BY ALL
)
SELECT symbol, window_start, coalesce(news.n, 0) AS n_articles, avg_score,
       coalesce(bars.n, 0) AS n_ticks, open_price, close_price
FROM news FULL JOIN bars USING (symbol, window_start)
