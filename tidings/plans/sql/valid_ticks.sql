SELECT DISTINCT tick_id, symbol, price, make_timestamp(epoch_us(tick_time)) AS tick_time
FROM price_ticks
WHERE isfinite(price) AND price > 0
