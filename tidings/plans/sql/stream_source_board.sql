SELECT source, count(*) OVER feed AS n_articles,
       count(*) FILTER (sentiment = 'BULLISH') OVER feed AS n_bullish,
       count(*) FILTER (sentiment = 'BEARISH') OVER feed AS n_bearish,
       collected_at AS latest_at, title AS latest_title, sentiment_score AS latest_score
FROM {{scored_messages}}
WHERE source IS NOT NULL AND collected_at IS NOT NULL
WINDOW feed AS (PARTITION BY source)
QUALIFY row_number() OVER (
    PARTITION BY source ORDER BY collected_at DESC, msg_partition DESC, msg_offset DESC) = 1
