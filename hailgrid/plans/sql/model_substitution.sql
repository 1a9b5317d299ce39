-- uses: usable
SELECT wanted.vehicle_model AS wanted_model, other.vehicle_model AS other_model, count(*) AS occasions,
       sum(wanted.zero)::BIGINT AS zero_opens, sum(other.supply)::BIGINT AS other_supply,
       sum(wanted.zero) / any_value(all_opens) AS share
FROM (SELECT *, sum(zero) OVER (PARTITION BY vehicle_model) AS all_opens FROM usable WHERE zero > 0)
     AS wanted
JOIN usable AS other USING (cell_id, bucket_start)
WHERE other.supply > 0 AND other.vehicle_model != wanted.vehicle_model
GROUP BY ALL
