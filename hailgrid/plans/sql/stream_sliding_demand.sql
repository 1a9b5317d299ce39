-- uses: counted
SELECT cell_id, vehicle_model, bucket_start - to_seconds(back) AS span_start,
       bucket_start + to_seconds(900 - back) AS span_end, sum(free)::BIGINT AS free_driver_count,
       sum(zero)::BIGINT AS app_open_count_zero_vehicles,
       sum(nonzero)::BIGINT AS app_open_count_nonzero_vehicles, sum(trip)::BIGINT AS trip_request_count,
       sum(trip) + any_value(ratio) * sum(zero) AS demand, sum(free)::BIGINT AS supply
FROM (SELECT *, unnest([0, 300, 600]) AS back FROM counted)
GROUP BY ALL
