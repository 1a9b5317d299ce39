-- uses: ride_events
-- Driver events with a sender, each delivery once.
SELECT DISTINCT message_id, sender_id, publish_time, event_time, bucket_start, vehicle_model, cell_id,
       on_shift, status, kind IS NOT NULL AS is_free, is_counted, created_json ->> '$' AS created
FROM ride_events
WHERE stream = 'driver' AND sender_id IS NOT NULL
