SELECT collected_at, sentiment, sentiment_score, title, source FROM {{scored_messages}}
