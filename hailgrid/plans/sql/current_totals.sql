-- uses: current_rows
SELECT bucket_label, cell_id, vehicle_model, bucket_start, insertion_time, free_driver_count,
       app_open_count_zero_vehicles, app_open_count_nonzero_vehicles, trip_request_count, demand, supply,
       stored_rows
FROM current_rows
