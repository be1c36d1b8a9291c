SELECT id, title, substr(summary, 1, 500) AS summary, link, source, published AS published_at,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS collected_at
FROM {{first_sightings}}
