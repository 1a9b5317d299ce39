-- uses: counted
SELECT cell_id, bucket_start, vehicle_model, count(*) FILTER (is_late) AS late_events,
       count(DISTINCT publish_window) FILTER (is_late) AS corrections,
       max(publish_window) FILTER (is_late) AS last_correction,
       sum(if(is_late, 0, trip)) + any_value(ratio) * sum(if(is_late, 0, zero)) AS demand_on_time,
       sum(if(is_late, 0, free))::BIGINT AS supply_on_time,
       sum(trip) + any_value(ratio) * sum(zero) AS demand, sum(free)::BIGINT AS supply
FROM (SELECT *, publish_window > bucket_start + INTERVAL 300 SECOND AS is_late FROM counted)
GROUP BY ALL
HAVING late_events > 0
