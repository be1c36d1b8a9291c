SELECT * FROM {{publish_new_articles}} WHERE id NOT IN (SELECT id FROM published_ids)
