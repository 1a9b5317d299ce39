-- uses: counted
WITH opens AS (
    SELECT cell_id, vehicle_model, list_min(
               [try_cast(eta AS BIGINT)
                FOR eta IN [list_reverse(json_extract(offer, '$.*'))[
                                list_position(list_reverse(json_keys(offer)), 'eta')]::VARCHAR
                            FOR offer IN json_extract(offers_json, '$[*]')]
                IF regexp_full_match(eta, '-0|\d+')]) AS wait
    FROM counted
    WHERE kind = 'nonzero'
)
SELECT cell_id, vehicle_model, list(wait ORDER BY wait)[(count(*) + 1) // 2] AS p50_seconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds, count(*) AS opens
FROM opens
WHERE wait IS NOT NULL
GROUP BY cell_id, vehicle_model
