WITH sentiment_archive AS {{scored_messages}}
SELECT * FROM {{window_sentiment}}
