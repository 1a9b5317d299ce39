-- uses: version_chains
SELECT bucket_label, cell_id, vehicle_model, version_number, insertion_time,
       coalesce(free_driver_count, 0) - coalesce(lag(free_driver_count) OVER chain, 0) AS free_change,
       coalesce(app_open_count_zero_vehicles, 0)
           - coalesce(lag(app_open_count_zero_vehicles) OVER chain, 0) AS zero_change,
       coalesce(app_open_count_nonzero_vehicles, 0)
           - coalesce(lag(app_open_count_nonzero_vehicles) OVER chain, 0) AS nonzero_change,
       coalesce(trip_request_count, 0) - coalesce(lag(trip_request_count) OVER chain, 0) AS trip_change,
       lead(version_number) OVER chain IS NULL AS is_current
FROM version_chains
WINDOW chain AS (PARTITION BY bucket_label, cell_id, vehicle_model ORDER BY version_number)
