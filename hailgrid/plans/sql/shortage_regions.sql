-- uses: usable, adjacent
WITH RECURSIVE short_cells AS (
    SELECT bucket_date, cell_id, sum(demand) - sum(supply) AS shortage
    FROM usable
    GROUP BY ALL
    HAVING round(shortage, 6) > 0
), reached AS (
    SELECT bucket_date, cell_id AS start, cell_id, shortage FROM short_cells
    UNION
    SELECT reached.bucket_date, start, short_cells.cell_id, short_cells.shortage
    FROM reached
    JOIN adjacent USING (cell_id)
    JOIN short_cells ON short_cells.cell_id = neighbour AND short_cells.bucket_date = reached.bucket_date
)
SELECT bucket_date, start AS cell_id, min(reached.cell_id::UBIGINT)::VARCHAR AS region_id,
       count(*) AS region_cells, sum(shortage) AS region_shortage
FROM reached
GROUP BY bucket_date, start
