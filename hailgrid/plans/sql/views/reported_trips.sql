-- uses: ride_events
-- Driver events with their body.currentTrip, if that is a 64-bit integer.
SELECT *, list_reverse(json_extract(body_json, '$.*'))[
              list_position(list_reverse(json_keys(body_json)), 'currentTrip')]::VARCHAR AS trip,
       if(regexp_full_match(trip, '-?\d+'), try_cast(trip AS BIGINT), NULL) AS trip_id
FROM ride_events
WHERE stream = 'driver'
