-- uses: counted
SELECT cell_id, bucket_start, vehicle_model, sum(zero)::BIGINT AS app_open_count_zero_vehicles,
       sum(trip)::BIGINT AS trip_request_count,
       count(request_id) FILTER (kind = 'trip') AS cancelled_trips,
       trip_request_count - cancelled_trips AS net_trips,
       sum(trip) + any_value(ratio) * sum(zero) AS demand,
       net_trips + any_value(ratio) * sum(zero) AS net_demand
FROM counted
LEFT JOIN (SELECT DISTINCT request_id FROM trip_updates WHERE status = 'cancelled')
    ON request_id = event_id
WHERE kind IN ('trip', 'zero')
GROUP BY cell_id, bucket_start, vehicle_model
