-- uses: archive_elements as payloads, described, ratios
SELECT bucket_label, cell_id, vehicle_model, count(*) FILTER (kind = 'free') AS free_driver_count,
       count(*) FILTER (kind = 'zero') AS app_open_count_zero_vehicles,
       count(*) FILTER (kind = 'nonzero') AS app_open_count_nonzero_vehicles,
       count(*) FILTER (kind = 'trip') AS trip_request_count,
       trip_request_count + coalesce(any_value(ratio), 1) * app_open_count_zero_vehicles AS demand,
       free_driver_count AS supply
FROM described LEFT JOIN ratios USING (cell_id)
WHERE is_counted
GROUP BY bucket_label, cell_id, vehicle_model
