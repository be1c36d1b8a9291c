WITH articles AS (
    SELECT id, title, substr(summary, 1, 500) AS summary, source, fetched_at AS collected_at
    FROM {{first_sightings}}
)
SELECT id, title, source, sentiment, sentiment_score, collected_at FROM {{scored_articles}}
