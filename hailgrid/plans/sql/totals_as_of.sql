-- uses: version_chains
SELECT bucket_label, cell_id, vehicle_model, insertion_time, free_driver_count,
       app_open_count_zero_vehicles, app_open_count_nonzero_vehicles, trip_request_count, demand, supply,
       count(*) OVER chain - version_number AS later_versions
FROM version_chains
WINDOW chain AS (PARTITION BY bucket_label, cell_id, vehicle_model)
QUALIFY version_number = count_if(insertion_time <= 1740729600000000) OVER chain
