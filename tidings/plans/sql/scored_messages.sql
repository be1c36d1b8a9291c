WITH articles AS {{decoded_messages}}
SELECT * FROM {{scored_articles}}
