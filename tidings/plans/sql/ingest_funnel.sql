WITH firsts AS {{first_sightings}},
shortened AS (
    WITH feed_entries AS (
        SELECT * REPLACE (substr(summary, 1, 500) AS summary) FROM firsts WHERE length(summary) > 500
    )
    SELECT * FROM {{sightings}}
)
SELECT source, count(*) AS n_entries, count(*) FILTER (is_relevant) AS n_relevant,
       (SELECT count(*) FROM firsts f WHERE f.source = s.source) AS n_published,
       (SELECT count(*) FROM shortened c WHERE c.source = s.source) AS n_cut,
       (SELECT count(*) FROM shortened c WHERE c.source = s.source AND NOT c.is_relevant) AS n_keyword_lost
FROM (SELECT DISTINCT * FROM {{sightings}}) s
GROUP BY source
