WITH numbered AS (
    SELECT *, row_number() OVER by_link AS place, count(*) OVER (PARTITION BY source, link) AS n,
           title IS DISTINCT FROM lag(title) OVER by_link AS is_new
    FROM (SELECT DISTINCT * FROM {{sightings}} WHERE link <> '')
    WINDOW by_link AS (PARTITION BY source, link ORDER BY poll_id, feed_pos, entry_pos)
)
SELECT source, link, row_number() OVER versions AS version, title, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, n + 1) - place AS n_sightings
FROM numbered
WHERE is_new
WINDOW versions AS (PARTITION BY source, link ORDER BY place)
