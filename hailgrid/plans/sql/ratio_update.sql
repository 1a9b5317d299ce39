-- uses: current_rows, ratios
SELECT cell_id, trips, opens_with_vehicles, coalesce(ratio, 1) AS old_ratio,
       if(opens_with_vehicles = 0, old_ratio, old_ratio * trips / opens_with_vehicles) AS new_ratio,
       ratio IS NOT NULL AS had_ratio
FROM (
    SELECT cell_id, coalesce(sum(trip_request_count), 0)::BIGINT AS trips,
           coalesce(sum(app_open_count_nonzero_vehicles), 0)::BIGINT AS opens_with_vehicles
    FROM current_rows
    GROUP BY cell_id
) LEFT JOIN ratios USING (cell_id)
