-- uses: usable
WITH grid AS (
    SELECT cell_id, bucket_date + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT cell_id, bucket_date FROM usable)
), hours AS (
    SELECT cell_id, date_trunc('hour', bucket_start) AS hour_start, sum(demand) AS demand,
           sum(supply)::BIGINT AS supply
    FROM usable
    GROUP BY ALL
)
SELECT cell_id, hour_start, coalesce(demand, 0) AS demand, coalesce(supply, 0) AS supply,
       hours.demand IS NOT NULL AS observed,
       sum(coalesce(hours.demand, 0)) OVER (PARTITION BY cell_id, hour_start::DATE ORDER BY hour_start)
           AS demand_so_far
FROM grid LEFT JOIN hours USING (cell_id, hour_start)
