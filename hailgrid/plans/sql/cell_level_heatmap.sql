-- uses: usable
SELECT s2_level, area::VARCHAR AS area_id, bucket_date,
       rtrim(lower(lpad(hex(area), 16, '0')), '0') AS area_token, count(DISTINCT cell_id) AS active_cells,
       sum(demand) AS demand, sum(supply)::BIGINT AS supply,
       sum(greatest(demand - supply, 0)) AS unmet_demand
FROM (
    SELECT *, (((cell >> (30 - 2 * s2_level)) * 2 + 1)::HUGEINT << (60 - 2 * s2_level))::UBIGINT AS area
    FROM (SELECT *, unnest([7, 10, 13]) AS s2_level FROM usable)
)
GROUP BY ALL
