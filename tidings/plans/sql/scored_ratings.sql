WITH articles AS (SELECT * FROM rated_articles)
SELECT * FROM {{scored_articles}}
