WITH pages AS (
    SELECT poll_id, feed_pos, list(DISTINCT id) AS ids FROM {{sightings}} GROUP BY ALL
), compared AS (
    SELECT *, lag(poll_id) OVER polls AS previous_poll_id, lag(ids) OVER polls AS previous,
           if(previous IS NULL, NULL, len(list_intersect(ids, previous))) AS n_kept
    FROM pages
    WINDOW polls AS (PARTITION BY feed_pos ORDER BY poll_id)
)
SELECT poll_id, feed_pos, previous_poll_id, len(ids) AS n_ids, len(ids) - n_kept AS n_added,
       len(previous) - n_kept AS n_removed, n_kept = 0 AS possible_gap
FROM compared
