-- uses: usable
WITH RECURSIVE zones AS (
    SELECT s2_level, cell >> (30 - 2 * s2_level) AS zone, count(DISTINCT cell) AS active_cells,
           sum(demand) AS demand, sum(supply)::BIGINT AS supply
    FROM (SELECT *, unnest(range(8, 16))::INT AS s2_level FROM usable)
    GROUP BY ALL
), reached AS (
    SELECT * FROM zones WHERE s2_level = 8
    UNION ALL
    SELECT zones.*
    FROM reached JOIN zones ON zones.s2_level = reached.s2_level + 1 AND zones.zone >> 2 = reached.zone
    WHERE round(reached.demand, 6) > 200
)
SELECT ((zone * 2 + 1)::HUGEINT << (60 - 2 * s2_level))::VARCHAR AS zone_id, * EXCLUDE (zone)
FROM reached
WHERE s2_level = 15 OR round(demand, 6) <= 200
