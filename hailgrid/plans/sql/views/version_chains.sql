-- The distinct versions of each key, numbered in version order.
SELECT *, row_number() OVER (
           PARTITION BY bucket_label, cell_id, vehicle_model
           ORDER BY insertion_time, free_driver_count NULLS FIRST,
                    app_open_count_zero_vehicles NULLS FIRST, app_open_count_nonzero_vehicles NULLS FIRST,
                    trip_request_count NULLS FIRST, demand NULLS FIRST, supply NULLS FIRST
       ) AS version_number
FROM (SELECT *, count(*) AS copies FROM count_versions GROUP BY ALL)
