SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       first(source ORDER BY poll_id, feed_pos, entry_pos) AS first_source,
       count(*) AS n_sightings, count(DISTINCT source) AS n_sources,
       count(DISTINCT summary) AS n_summaries, count(DISTINCT (title, link)) > 1 AS collides
FROM (SELECT DISTINCT * FROM {{sightings}})
GROUP BY id
