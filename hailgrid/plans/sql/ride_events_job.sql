-- uses: merged_totals, current_rows
SELECT * EXCLUDE (was_stored, added_events, ratio),
       trip_request_count + ratio * app_open_count_zero_vehicles AS demand,
       free_driver_count AS supply, true AS updated
FROM merged_totals
UNION ALL BY NAME
SELECT * EXCLUDE (insertion_time, stored_rows, revised, bucket_start), false AS updated
FROM current_rows ANTI JOIN merged_totals USING (bucket_label, cell_id, vehicle_model)
