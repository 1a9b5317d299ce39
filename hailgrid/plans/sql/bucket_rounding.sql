-- uses: ride_events
WITH choices AS (
    SELECT *, unnest(['down', 'up', 'nearest']) AS mode, epoch(event_time) % 86400 / window_seconds AS steps
    FROM (SELECT event_time, unnest([10, 300, 420]) AS window_seconds FROM ride_events)
), rounded AS (
    SELECT window_seconds, mode, event_time::DATE + to_seconds(window_seconds * CASE mode
               WHEN 'down' THEN floor(steps) WHEN 'up' THEN ceil(steps) ELSE floor(steps + 0.5) END
           ) AS bucket_start
    FROM choices
)
SELECT *, strftime(bucket_start, '%Y/%m/%d/%H-%M-%S') AS bucket_path,
       strftime(bucket_start, '%d-%m-%Y %H:%M:%S') AS bucket_label, count(*) AS event_count
FROM rounded
GROUP BY ALL
