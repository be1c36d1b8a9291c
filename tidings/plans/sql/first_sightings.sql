SELECT * FROM {{sightings}}
WHERE is_relevant
QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_id, feed_pos, entry_pos) = 1
