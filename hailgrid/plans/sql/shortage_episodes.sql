-- uses: usable
SELECT cell_id, vehicle_model, min(bucket_start) AS episode_start,
       max(bucket_start) + INTERVAL 300 SECOND AS episode_end, count(*) AS bucket_count,
       sum(demand - supply) AS unmet_demand,
       first(bucket_start ORDER BY demand - supply DESC, bucket_start) AS worst_bucket
FROM (
    SELECT *, epoch(bucket_start) / 300
              - row_number() OVER (PARTITION BY cell_id, vehicle_model ORDER BY bucket_start) AS run
    FROM usable
    WHERE demand > supply
)
GROUP BY cell_id, vehicle_model, run
HAVING bucket_count >= 2
