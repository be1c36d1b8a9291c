WITH feed_entries AS {{parse_feed_documents}}
SELECT poll_id, count(id) AS n_published
FROM (SELECT DISTINCT poll_id FROM feed_snapshots) LEFT JOIN {{stream_first_sightings}} USING (poll_id)
GROUP BY poll_id
