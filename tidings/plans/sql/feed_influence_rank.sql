WITH RECURSIVE seen AS MATERIALIZED {{sightings}},
carried AS (
    SELECT DISTINCT id, source AS voter,
           first(source) OVER (PARTITION BY id ORDER BY fetched_at, poll_id, feed_pos, entry_pos) AS leader
    FROM seen WHERE title || link <> ''
), votes AS MATERIALIZED (
    SELECT voter, leader, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY voter) AS share
    FROM carried WHERE voter <> leader GROUP BY voter, leader
), sources AS MATERIALIZED (SELECT source, count(*) OVER () AS n_sources FROM seen GROUP BY source),
ranks(step, source, influence) AS (
    SELECT 0, source, 1 / n_sources FROM sources
    UNION ALL
    SELECT step + 1, source, 0.85 * inflow + (1 - 0.85 * sum(inflow) OVER ()) / count(*) OVER ()
    FROM (
        SELECT step, source, sum(flow) AS inflow
        FROM (SELECT step, source, 0::DOUBLE AS flow FROM ranks
              UNION ALL
              SELECT step, leader, influence * share FROM ranks JOIN votes ON voter = source)
        GROUP BY step, source
    )
    WHERE step < 170
)
SELECT source, (SELECT coalesce(sum(n), 0) FROM votes WHERE leader = source)::BIGINT AS n_votes, influence
FROM ranks
WHERE step = 170
