-- uses: running_totals
SELECT bucket_label, cell_id, vehicle_model, publish_window, free AS free_driver_count,
       zero AS app_open_count_zero_vehicles, nonzero AS app_open_count_nonzero_vehicles,
       trip AS trip_request_count, trip + ratio * zero AS demand, free AS supply
FROM running_totals
