-- uses: counted
WITH distinct_events AS (
    SELECT cell_id, bucket_start, vehicle_model, free, zero, nonzero, trip, ratio, event_id,
           if(event_id IS NULL, message_id, NULL) AS stand_in, count(*) AS copies
    FROM counted
    GROUP BY ALL
)
SELECT cell_id, bucket_start, vehicle_model, sum(free)::BIGINT AS free_driver_count,
       sum(zero)::BIGINT AS app_open_count_zero_vehicles,
       sum(nonzero)::BIGINT AS app_open_count_nonzero_vehicles, sum(trip)::BIGINT AS trip_request_count,
       sum(trip) + any_value(ratio) * sum(zero) AS demand, sum(free)::BIGINT AS supply,
       sum(copies - 1)::BIGINT AS duplicates
FROM distinct_events
GROUP BY ALL
