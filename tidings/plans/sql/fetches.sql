SELECT DISTINCT poll_id, feed_pos, source, body, error,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM feed_snapshots
