-- uses: counted, current_rows
-- The keys with a counted event, on top of their stored current rows.
SELECT bucket_label, cell_id, vehicle_model, any_value(insertion_time) IS NOT NULL AS was_stored,
       count(*) AS added_events,
       (sum(free) + coalesce(any_value(stored.free_driver_count), 0))::BIGINT AS free_driver_count,
       (sum(zero) + coalesce(any_value(stored.app_open_count_zero_vehicles), 0))::BIGINT
           AS app_open_count_zero_vehicles,
       (sum(nonzero) + coalesce(any_value(stored.app_open_count_nonzero_vehicles), 0))::BIGINT
           AS app_open_count_nonzero_vehicles,
       (sum(trip) + coalesce(any_value(stored.trip_request_count), 0))::BIGINT AS trip_request_count,
       any_value(ratio) AS ratio
FROM counted LEFT JOIN current_rows AS stored USING (bucket_label, cell_id, vehicle_model)
GROUP BY bucket_label, cell_id, vehicle_model
