-- uses: usable, adjacent
WITH around AS (
    SELECT adjacent.cell_id, bucket_start, vehicle_model, sum(demand) AS demand, sum(supply) AS supply
    FROM usable JOIN adjacent ON neighbour = usable.cell_id
    GROUP BY ALL
)
SELECT cell_id, bucket_start, vehicle_model, usable.demand + coalesce(around.demand, 0) AS area_demand,
       (usable.supply + coalesce(around.supply, 0))::BIGINT AS area_supply,
       least(1 + 0.25 * greatest(floor(round(area_demand / greatest(area_supply, 1), 6)) - 1, 0), 3)
           AS multiplier
FROM usable LEFT JOIN around USING (cell_id, bucket_start, vehicle_model)
WHERE usable.demand > 0
