-- uses: counted
SELECT bucket_label, cell_id, vehicle_model, sum(free)::BIGINT AS free_driver_count,
       sum(zero)::BIGINT AS app_open_count_zero_vehicles,
       sum(nonzero)::BIGINT AS app_open_count_nonzero_vehicles, sum(trip)::BIGINT AS trip_request_count,
       sum(trip) + any_value(ratio) * sum(zero) AS demand, sum(free)::BIGINT AS supply
FROM counted
GROUP BY ALL
