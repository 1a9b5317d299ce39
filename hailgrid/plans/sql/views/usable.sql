-- uses: current_rows
-- The current rows with a well-formed key; `cell` is the id without its marker bit and zeros.
SELECT cell_id, (try_cast(cell_id AS HUGEINT) >> 31)::BIGINT AS cell, bucket_start,
       bucket_start::DATE AS bucket_date, vehicle_model, insertion_time, revised,
       coalesce(free_driver_count, 0) AS free, coalesce(app_open_count_zero_vehicles, 0) AS zero,
       coalesce(app_open_count_nonzero_vehicles, 0) AS nonzero, coalesce(trip_request_count, 0) AS trip,
       if(isfinite(demand), demand, 0) AS demand, coalesce(supply, 0) AS supply
FROM current_rows
WHERE epoch(bucket_start)::BIGINT % 300 = 0 AND year(bucket_start) BETWEEN 1970 AND 2200
  AND regexp_full_match(cell_id, '[1-9]\d*') AND try_cast(cell_id AS HUGEINT) >> 61 < 6
  AND try_cast(cell_id AS HUGEINT) % 2147483648 = 1073741824
