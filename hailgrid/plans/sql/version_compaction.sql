-- uses: current_rows
SELECT bucket_start::DATE AS bucket_date, sum(stored_rows)::BIGINT AS rows_before, count(*) AS rows_after,
       coalesce(sum(free_driver_count), 0)::BIGINT AS free_driver_count,
       coalesce(sum(app_open_count_zero_vehicles), 0)::BIGINT AS app_open_count_zero_vehicles,
       coalesce(sum(app_open_count_nonzero_vehicles), 0)::BIGINT AS app_open_count_nonzero_vehicles,
       coalesce(sum(trip_request_count), 0)::BIGINT AS trip_request_count
FROM current_rows
GROUP BY ALL
