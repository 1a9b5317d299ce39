-- uses: ride_events
SELECT stream, publish_time::DATE AS publish_date,
       CASE WHEN lag_seconds < 0 THEN 'early' WHEN lag_seconds < 60 THEN 'minute'
            WHEN lag_seconds < 300 THEN 'window' WHEN lag_seconds < 3600 THEN 'hour'
            WHEN lag_seconds < 86400 THEN 'day' ELSE 'older' END AS lag_class,
       count(*) AS event_count, count(*) FILTER (publish_window != bucket_start) AS outside_bucket,
       min(lag_seconds) AS min_lag_seconds, max(lag_seconds) AS max_lag_seconds
FROM ride_events
GROUP BY ALL
