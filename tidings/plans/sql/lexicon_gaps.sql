WITH articles AS (SELECT * FROM rated_articles WHERE rating IS NOT NULL)
SELECT token, count(*) AS n_rows, count(*) FILTER (rating = 'BULLISH') AS n_bullish,
       count(*) FILTER (rating = 'BEARISH') AS n_bearish, (n_bullish - n_bearish) / n_rows AS lean
FROM articles JOIN (SELECT DISTINCT text, token FROM {{text_tokens}}) ON text = concat_ws(' ', title, summary)
WHERE token NOT IN (SELECT token FROM lexicon)
GROUP BY token
HAVING count(*) >= 3
