WITH closes AS (
    SELECT symbol, date_trunc('hour', tick_time) AS hour, last(price ORDER BY tick_time, tick_id) AS close
    FROM {{valid_ticks}} GROUP BY ALL
)
SELECT c.symbol, c.hour, c.close / p.close - 1 AS price_return
FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.hour = c.hour - INTERVAL 1 HOUR
