-- uses: ride_events
SELECT app_open.message_id, app_open.sender_id, app_open.event_time, app_open.kind,
       trip.message_id AS trip_message_id,
       date_diff('second', app_open.event_time, trip.event_time) AS wait_seconds
FROM ride_events AS app_open
LEFT JOIN (FROM ride_events WHERE stream = 'trip') AS trip
       ON trip.sender_id = app_open.sender_id
      AND trip.event_time BETWEEN app_open.event_time AND app_open.event_time + INTERVAL 600 SECOND
WHERE app_open.stream = 'passenger' AND app_open.sender_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_open.message_id ORDER BY trip.event_time, trip.message_id) = 1
