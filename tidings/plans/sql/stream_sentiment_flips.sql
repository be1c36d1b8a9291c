WITH ordered AS (
    SELECT *, row_number() OVER in_time AS place,
           sentiment = lag(sentiment, 1) OVER in_time AND sentiment = lag(sentiment, 2) OVER in_time AS is_third
    FROM {{coin_mentions}} WHERE sentiment <> 'NEUTRAL'
    WINDOW in_time AS (PARTITION BY symbol ORDER BY collected_at, id NULLS LAST, sentiment)
), turns AS (
    SELECT * FROM ordered WHERE is_third
    QUALIFY sentiment IS DISTINCT FROM lag(sentiment) OVER (PARTITION BY symbol ORDER BY place)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY place) AS flip_no, sentiment AS signal,
       collected_at AS flipped_at, id
FROM turns
