-- uses: usable as cells, squares
-- Two cells share an edge if an edge's midpoint, in whole steps on the cube, belongs to both.
WITH midpoints AS (
    SELECT cell_id, [[n, a, b], [-a, n, b], [-a, -b, n],
                     [-n, -b, -a], [b, -n, -a], [b, a, -n]][face + 1] AS midpoint
    FROM (SELECT *, 32768 AS n, 2 * i + 1 + di - n AS a, 2 * j + 1 + dj - n AS b
          FROM squares, (VALUES (1, 0), (-1, 0), (0, 1), (0, -1)) AS steps(di, dj))
)
SELECT own.cell_id, other.cell_id AS neighbour
FROM midpoints AS own JOIN midpoints AS other USING (midpoint)
WHERE own.cell_id != other.cell_id
