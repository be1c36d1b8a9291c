SELECT id, poll_id, feed_pos, entry_pos, source, fetched_at
FROM {{first_sightings}}
WHERE id NOT IN (SELECT id FROM published_ids)
