WITH RECURSIVE variants AS (SELECT DISTINCT id, title, link FROM {{sightings}}),
ties AS (
    SELECT id AS a, min(id) OVER (PARTITION BY title) AS b FROM variants WHERE title <> ''
    UNION SELECT id, min(id) OVER (PARTITION BY link) FROM variants WHERE link <> ''
), edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(id, origin) AS (
    SELECT id, id FROM variants
    UNION SELECT b, origin FROM reached JOIN edges ON a = id WHERE origin < b
)
SELECT id, min(origin) AS story_id, count(*) OVER (PARTITION BY min(origin)) AS story_size
FROM reached
GROUP BY id
