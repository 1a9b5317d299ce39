-- uses: archive_elements as payloads, described, current_rows, ratios
WITH recount AS (
    SELECT bucket_label, cell_id, vehicle_model, count(*) FILTER (kind = 'free') AS free,
           count(*) FILTER (kind = 'zero') AS zero, count(*) FILTER (kind = 'nonzero') AS nonzero,
           count(*) FILTER (kind = 'trip') AS trip
    FROM described
    WHERE is_counted AND file_path IN (
        SELECT min(file_path) FROM files GROUP BY stream, path_model, path_time, file_text)
    GROUP BY ALL
), raised AS (
    SELECT bucket_label, cell_id, vehicle_model, greatest(free, free_driver_count) AS free,
           greatest(zero, app_open_count_zero_vehicles) AS zero,
           greatest(nonzero, app_open_count_nonzero_vehicles) AS nonzero,
           greatest(trip, trip_request_count) AS trip,
           coalesce(list_sum([free_driver_count, app_open_count_zero_vehicles,
                              app_open_count_nonzero_vehicles, trip_request_count]), 0) AS stored_events
    FROM recount LEFT JOIN current_rows USING (bucket_label, cell_id, vehicle_model)
)
SELECT bucket_label, cell_id, vehicle_model,
       (free + zero + nonzero + trip - stored_events)::BIGINT AS missing_events,
       free AS free_driver_count, zero AS app_open_count_zero_vehicles,
       nonzero AS app_open_count_nonzero_vehicles, trip AS trip_request_count,
       trip + coalesce(ratio, 1) * zero AS demand, free AS supply
FROM raised LEFT JOIN ratios USING (cell_id)
WHERE missing_events > 0
