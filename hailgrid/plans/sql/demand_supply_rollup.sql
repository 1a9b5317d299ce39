-- uses: usable
SELECT CASE grouping(vehicle_model, bucket_date, bucket_hour) WHEN 0 THEN 'model_hour'
            WHEN 1 THEN 'model_day' WHEN 3 THEN 'model' WHEN 5 THEN 'day' ELSE 'total' END AS grain,
       vehicle_model, bucket_date, bucket_hour, sum(free)::BIGINT AS free_driver_count,
       sum(zero)::BIGINT AS app_open_count_zero_vehicles,
       sum(nonzero)::BIGINT AS app_open_count_nonzero_vehicles, sum(trip)::BIGINT AS trip_request_count,
       sum(demand) AS demand, sum(supply)::BIGINT AS supply, count(DISTINCT cell_id) AS active_cells,
       sum(demand) / nullif(sum(supply), 0) AS demand_per_supply
FROM (SELECT *, hour(bucket_start)::INT AS bucket_hour FROM usable)
GROUP BY GROUPING SETS ((vehicle_model, bucket_date, bucket_hour), (vehicle_model, bucket_date),
                        (vehicle_model), (bucket_date), ())
HAVING count(*) > 0
