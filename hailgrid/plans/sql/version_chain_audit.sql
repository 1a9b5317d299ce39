-- uses: version_chains
WITH judged AS (
    SELECT *, free_driver_count < lag(free_driver_count) OVER chain
           OR app_open_count_zero_vehicles < lag(app_open_count_zero_vehicles) OVER chain
           OR app_open_count_nonzero_vehicles < lag(app_open_count_nonzero_vehicles) OVER chain
           OR trip_request_count < lag(trip_request_count) OVER chain AS falls,
           free_driver_count IS NULL OR app_open_count_zero_vehicles IS NULL
           OR app_open_count_nonzero_vehicles IS NULL OR trip_request_count IS NULL
           OR demand IS NULL OR supply IS NULL AS is_incomplete
    FROM version_chains
    WINDOW chain AS (PARTITION BY bucket_label, cell_id, vehicle_model ORDER BY version_number)
)
SELECT bucket_label, cell_id, vehicle_model, count(*) AS versions,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) - count(DISTINCT insertion_time) AS tied_versions,
       count(*) FILTER (falls) AS falling_versions,
       count(*) FILTER (is_incomplete) AS incomplete_versions,
       count(*) FILTER (supply != free_driver_count) AS supply_mismatches
FROM judged
GROUP BY ALL
HAVING repeated_rows + tied_versions + falling_versions + incomplete_versions + supply_mismatches > 0
