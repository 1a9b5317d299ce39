-- uses: ride_events
SELECT stream, message_id, publish_time, sender_id, event_id, event_time, bucket_start, vehicle_model,
       lat, lng, cell_id, kind
FROM ride_events
