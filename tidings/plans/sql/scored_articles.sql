-- A table called articles with its four-decimal score, stored score and label.
WITH sums AS (
    SELECT text, sum(valence ORDER BY pos) AS total,
           length(text) - length(replace(text, '!', '')) AS bangs,
           length(text) - length(replace(text, '?', '')) AS questions
    FROM {{text_valences}} GROUP BY text
), boosted AS (
    SELECT text, total + sign(total) * (0.292 * least(bangs, 4)
           + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS s
    FROM sums WHERE abs(total) > 1e-9
)
SELECT articles.*, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS score, score::FLOAT AS sentiment_score,
       CASE WHEN score >= 0.05 THEN 'BULLISH' WHEN score <= -0.05 THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment
FROM articles LEFT JOIN boosted ON text = concat_ws(' ', title, summary)
