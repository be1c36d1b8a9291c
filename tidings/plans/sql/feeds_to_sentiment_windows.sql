WITH sentiment_archive AS {{scored_first_sightings}}
SELECT * FROM {{window_sentiment}}
