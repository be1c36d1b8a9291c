WITH cells AS (
    SELECT rating, unnest(['BULLISH', 'BEARISH', 'NEUTRAL']) AS sentiment
    FROM (SELECT unnest(['BULLISH', 'BEARISH', 'NEUTRAL']) AS rating)
), counted AS (
    SELECT rating, sentiment, count(rating_id) AS n_rows
    FROM cells LEFT JOIN {{scored_ratings}} USING (rating, sentiment) GROUP BY ALL
)
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY rating), 0) AS share_of_rating,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY sentiment), 0) AS share_of_sentiment
FROM counted
