SELECT id, title, source, sentiment, sentiment_score, collected_at FROM {{scored_messages}}
