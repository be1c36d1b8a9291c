WITH opens AS (
    SELECT symbol, date_trunc('hour', tick_time) AS hour_start, first(price ORDER BY tick_time, tick_id) AS open_price
    FROM {{valid_ticks}}
    WHERE symbol IN (SELECT symbol FROM coin_aliases)
    GROUP BY ALL
), positions AS (
    SELECT opens.*, coalesce(sign(n_bullish - n_bearish), 0)::INT AS position
    FROM opens LEFT JOIN {{coin_sentiment}} AS news
        ON news.symbol = opens.symbol AND news.hour_start + INTERVAL 1 HOUR = opens.hour_start
), returns AS (
    SELECT *, coalesce(lag(position) OVER coin * (open_price / lag(open_price) OVER coin - 1), 0)
              - 0.001::DOUBLE * abs(position - lag(position, 1, 0) OVER coin) AS net_return
    FROM positions
    WINDOW coin AS (PARTITION BY symbol ORDER BY hour_start)
)
SELECT *, 1 + sum(net_return) OVER coin AS equity, open_price / first(open_price) OVER coin AS hold_equity
FROM returns
WINDOW coin AS (PARTITION BY symbol ORDER BY hour_start)
