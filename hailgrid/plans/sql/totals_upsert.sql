-- uses: merged_totals
SELECT bucket_label, cell_id, vehicle_model, if(was_stored, 'update', 'insert') AS action, added_events,
       free_driver_count, app_open_count_zero_vehicles, app_open_count_nonzero_vehicles,
       trip_request_count, trip_request_count + ratio * app_open_count_zero_vehicles AS demand,
       free_driver_count AS supply
FROM merged_totals
