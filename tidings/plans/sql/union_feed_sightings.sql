SELECT 'entries' AS origin, * EXCLUDE (id, searched, is_relevant) FROM {{sightings}}
UNION ALL
SELECT 'snapshots', * EXCLUDE (id, searched, is_relevant)
FROM (WITH feed_entries AS {{parse_feed_documents}} SELECT * FROM {{sightings}})
