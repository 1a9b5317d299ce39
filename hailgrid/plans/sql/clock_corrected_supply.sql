-- uses: counted, driver_clocks
WITH reports AS (
    SELECT cell_id, vehicle_model, bucket_start, time_bucket(INTERVAL 300 SECOND, event_time
               - to_seconds(if(verdict = 'zone', 1800 * round(median_offset / 1800), 0))) AS true_bucket
    FROM counted LEFT JOIN driver_clocks USING (sender_id)
    WHERE kind = 'free'
)
SELECT cell_id, bucket_start, vehicle_model, coalesce(as_written.n, 0) AS supply,
       coalesce(set_right.n, 0) AS corrected_supply
FROM (SELECT cell_id, bucket_start, vehicle_model, count(*) AS n FROM reports GROUP BY ALL) AS as_written
FULL JOIN (SELECT cell_id, true_bucket AS bucket_start, vehicle_model, count(*) AS n
           FROM reports GROUP BY ALL) AS set_right USING (cell_id, bucket_start, vehicle_model)
WHERE supply != corrected_supply
