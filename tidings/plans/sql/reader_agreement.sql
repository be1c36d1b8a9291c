WITH rated AS (SELECT * FROM rated_articles WHERE rating IS NOT NULL),
compared AS (
    SELECT own.rating, avg((other.rating = own.rating)::INT) AS share
    FROM rated own LEFT JOIN rated other ON other.id = own.id AND other.rating_id <> own.rating_id
    GROUP BY own.rating_id, own.rating
)
SELECT rating, count(*) AS n_ratings, count(share) AS n_compared, avg(share) AS agreement
FROM compared
GROUP BY rating
