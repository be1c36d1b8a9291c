WITH feed_entries AS {{parse_feed_documents}}
SELECT * FROM {{publish_new_articles}}
