-- uses: usable, adjacent
WITH nearby AS (
    SELECT adjacent.cell_id, bucket_start, vehicle_model, sum(supply - demand) AS spare,
           first(neighbour ORDER BY supply - demand DESC, cell) AS best_neighbour
    FROM usable JOIN adjacent ON neighbour = usable.cell_id
    WHERE supply > demand
    GROUP BY ALL
)
SELECT cell_id, bucket_start, vehicle_model, demand - supply AS shortage,
       coalesce(spare, 0) AS neighbour_spare, best_neighbour,
       round(neighbour_spare, 6) >= round(shortage, 6) AS coverable
FROM usable LEFT JOIN nearby USING (cell_id, bucket_start, vehicle_model)
WHERE demand > supply
