WITH articles AS (
    SELECT id, title, source, substr(summary, 1, 500) AS summary, fetched_at AS collected_at
    FROM {{sightings}} JOIN {{story_clusters}} USING (id)
    WHERE is_relevant
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY poll_id, feed_pos, entry_pos) = 1
), sentiment_archive AS {{scored_articles}}
SELECT * RENAME (n_articles AS n_stories) FROM {{window_sentiment}}
