-- uses: usable
SELECT own.cell_id, own.bucket_start, own.vehicle_model,
       sum(other.demand) FILTER (age <= 1500) AS demand_30m,
       (sum(other.supply) FILTER (age <= 1500))::BIGINT AS supply_30m,
       demand_30m / nullif(supply_30m, 0) AS pressure,
       coalesce(sum(other.demand) FILTER (age BETWEEN 86400 AND 87900), 0) AS demand_30m_day_before
FROM usable AS own
JOIN usable AS other USING (cell_id, vehicle_model),
LATERAL (SELECT date_diff('second', other.bucket_start, own.bucket_start) AS age)
WHERE age BETWEEN 0 AND 87900
GROUP BY own.cell_id, own.bucket_start, own.vehicle_model
