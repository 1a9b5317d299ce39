-- uses: counted
SELECT cell_id, bucket_start, vehicle_model, sum(zero)::BIGINT AS zero_opens,
       count(DISTINCT person) FILTER (kind = 'zero') AS unserved_people, sum(trip)::BIGINT AS trips,
       count(DISTINCT person) FILTER (kind = 'trip') AS riding_people,
       trips + any_value(ratio) * zero_opens AS demand,
       riding_people + any_value(ratio) * unserved_people AS people_demand
FROM (SELECT *, coalesce('sender ' || sender_id, 'message ' || message_id) AS person FROM counted)
WHERE kind IN ('zero', 'trip')
GROUP BY cell_id, bucket_start, vehicle_model
