-- uses: ride_events as cells, squares
WITH centres AS (
    SELECT cell_id, face,
           [if(s >= 0.5, 4 * s * s - 1, 1 - 4 * (1 - s) * (1 - s)) / 3
            FOR s IN [(i + 0.5)::DOUBLE / 32768, (j + 0.5)::DOUBLE / 32768]] AS planar,
           planar[1] AS u, planar[2] AS v,
           [[1, u, v], [-u, 1, v], [-u, -v, 1], [-1, -v, -u], [v, -1, -u], [v, u, -1]][face + 1] AS point
    FROM squares
)
SELECT cell_id, rtrim(lower(lpad(hex(cell_id::UBIGINT), 16, '0')), '0') AS cell_token, face::INT AS face,
       degrees(atan2(point[3], sqrt(point[1] ** 2 + point[2] ** 2))) AS centre_lat,
       degrees(atan2(point[2], point[1])) AS centre_lng, count(*) AS event_count
FROM cells JOIN centres USING (cell_id)
GROUP BY ALL
