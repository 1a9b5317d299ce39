-- uses: counted
SELECT cell_id, vehicle_model, event_time::DATE AS event_date, sum(zero)::BIGINT AS zero_opens,
       sum(nonzero)::BIGINT AS nonzero_opens, sum(trip)::BIGINT AS trips,
       sum(zero) / nullif(sum(zero + nonzero), 0) AS no_vehicle_share,
       sum(trip) / nullif(sum(nonzero), 0) AS conversion, any_value(ratio) * sum(zero) AS lost_demand
FROM counted
WHERE stream != 'driver'
GROUP BY ALL
