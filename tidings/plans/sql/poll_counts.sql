WITH firsts AS {{first_sightings}}
SELECT poll_id, min(fetched_at) AS started_at, count(DISTINCT feed_pos) AS n_feeds,
       count(*) AS n_entries, count(*) FILTER (is_relevant) AS n_relevant,
       (SELECT count(*) FROM firsts WHERE firsts.poll_id = s.poll_id) AS n_published
FROM (SELECT DISTINCT * FROM {{sightings}}) s
GROUP BY poll_id
