-- The closed windows, as they come out when no message is dropped.
SELECT * FROM {{stream_live_windows}}
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(collected_at) FROM {{decoded_messages}})
