SELECT ['day_source', 'day', 'source', 'all'][grouping(day, source) + 1] AS level, day, source,
       count(*) AS n_articles, count(DISTINCT id) AS n_ids,
       count(*) FILTER (sentiment = 'BULLISH') AS n_bullish,
       count(*) FILTER (sentiment = 'BEARISH') AS n_bearish,
       count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral, avg(sentiment_score) AS avg_score
FROM (SELECT * REPLACE (coalesce(source, '') AS source), collected_at::DATE AS day FROM {{archived}})
WHERE day IS NOT NULL
GROUP BY CUBE (day, source)
HAVING count(*) > 0
