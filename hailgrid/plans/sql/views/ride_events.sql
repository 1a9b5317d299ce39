-- uses: decoded
SELECT *, (floor(epoch(publish_time)) - epoch(event_time))::BIGINT AS lag_seconds
FROM decoded
WHERE is_event
