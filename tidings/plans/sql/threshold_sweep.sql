WITH labelled AS (
    SELECT threshold_pct, rating, CASE
        WHEN score::DECIMAL(5, 4) * 100 >= threshold_pct THEN 'BULLISH'
        WHEN score::DECIMAL(5, 4) * 100 <= -threshold_pct THEN 'BEARISH'
        WHEN score IS NOT NULL THEN 'NEUTRAL' END AS label
    FROM range(1, 100) AS thresholds(threshold_pct) LEFT JOIN {{scored_ratings}} ON rating IS NOT NULL
)
SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (label = 'BULLISH') AS n_bullish,
       count(*) FILTER (label = 'BEARISH') AS n_bearish, count(*) FILTER (label = 'NEUTRAL') AS n_neutral,
       avg((label = rating)::INT) AS accuracy,
       row_number() OVER (ORDER BY count(*) FILTER (label = rating) DESC, threshold_pct) = 1 AS is_best
FROM labelled
GROUP BY threshold_pct
