-- uses: counted
SELECT publish_window, cell_id, bucket_start, vehicle_model, sum(free)::BIGINT AS free_driver_count,
       sum(zero)::BIGINT AS app_open_count_zero_vehicles,
       sum(nonzero)::BIGINT AS app_open_count_nonzero_vehicles, sum(trip)::BIGINT AS trip_request_count
FROM counted
GROUP BY ALL
