-- uses: driver_moves
SELECT from_cell, to_cell, count(*) AS moves, count(*) FILTER (is_free_move) AS free_moves,
       count(DISTINCT sender_id) AS drivers, avg(seconds) AS mean_seconds
FROM driver_moves
GROUP BY ALL
