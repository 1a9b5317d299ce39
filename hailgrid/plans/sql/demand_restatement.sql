-- uses: current_rows, ratios
SELECT *
FROM (
    SELECT bucket_label, cell_id, vehicle_model, coalesce(ratio, 1) AS ratio, demand AS old_demand,
           supply AS old_supply,
           coalesce(trip_request_count, 0) + coalesce(ratio, 1) * coalesce(app_open_count_zero_vehicles, 0)
               AS demand,
           coalesce(free_driver_count, 0) AS supply
    FROM current_rows LEFT JOIN ratios USING (cell_id)
)
WHERE (isfinite(old_demand) AND abs(old_demand - demand) <= 0.000001 AND old_supply = supply) IS NOT TRUE
