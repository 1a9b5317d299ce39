-- uses: ride_events
SELECT cell_id, bucket_start, vehicle_model, count(*) AS free_driver_count,
       count(*) FILTER (sender_id IS NULL) AS anonymous_reports,
       count(DISTINCT sender_id) AS distinct_drivers,
       count(DISTINCT sender_id) FILTER (age = 1) AS still_free
FROM (
    SELECT *, rank() OVER (PARTITION BY sender_id, bucket_start
                           ORDER BY event_time DESC, message_id DESC) AS age
    FROM ride_events
    WHERE stream = 'driver'
)
WHERE is_counted
GROUP BY ALL
