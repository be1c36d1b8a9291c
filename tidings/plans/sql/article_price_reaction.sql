WITH quotes AS (
    SELECT symbol, tick_time, last(price ORDER BY tick_id) AS price FROM {{valid_ticks}} GROUP BY ALL
), named AS (SELECT * FROM {{compact_archive}} JOIN {{title_symbols}} USING (title))
SELECT id, n.symbol, source, sentiment, collected_at, b.price AS price_before,
       if(a.tick_time > collected_at, a.price, NULL) AS price_after,
       price_after / price_before - 1 AS price_return
FROM named n
ASOF LEFT JOIN quotes b ON b.symbol = n.symbol AND b.tick_time <= collected_at
ASOF LEFT JOIN quotes a ON a.symbol = n.symbol AND a.tick_time <= collected_at + INTERVAL 1 HOUR
