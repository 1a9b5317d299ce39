-- uses: running_totals, current_rows
-- The versions that streaming the feeds adds to the stored totals, without their insertion times.
SELECT * EXCLUDE (ratio), trip_request_count + ratio * app_open_count_zero_vehicles AS demand,
       free_driver_count AS supply
FROM (
    SELECT bucket_label, cell_id, vehicle_model, publish_window, ratio,
           free + coalesce(free_driver_count, 0) AS free_driver_count,
           zero + coalesce(app_open_count_zero_vehicles, 0) AS app_open_count_zero_vehicles,
           nonzero + coalesce(app_open_count_nonzero_vehicles, 0) AS app_open_count_nonzero_vehicles,
           trip + coalesce(trip_request_count, 0) AS trip_request_count
    FROM running_totals LEFT JOIN current_rows USING (bucket_label, cell_id, vehicle_model)
)
