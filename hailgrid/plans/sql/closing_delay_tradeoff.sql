-- uses: counted
WITH per_key AS (
    SELECT delay, count(*) AS events,
           count(*) FILTER (publish_time >= bucket_start + to_seconds(delay)) AS lost
    FROM (SELECT *, unnest([300, 600, 900, 1800, 3600, 21600, 86400, 172800]) AS delay FROM counted)
    GROUP BY delay, cell_id, bucket_start, vehicle_model
)
SELECT delay AS close_after_seconds, sum(lost)::BIGINT AS lost_events,
       sum(lost) / sum(events) AS lost_share, count(*) FILTER (lost = 0) AS whole_keys,
       count(*) FILTER (lost NOT IN (0, events)) AS incomplete_keys,
       count(*) FILTER (lost = events) AS missed_keys
FROM per_key
GROUP BY delay
