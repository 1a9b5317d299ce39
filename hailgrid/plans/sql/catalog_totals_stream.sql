-- uses: merged_totals, current_rows, running_totals
WITH appended AS (
    SELECT bucket_label, cell_id, vehicle_model, count(*) AS appended_rows
    FROM running_totals
    GROUP BY ALL
), now AS (
    SELECT *, trip_request_count + ratio * app_open_count_zero_vehicles AS demand,
           free_driver_count AS supply
    FROM merged_totals
    JOIN appended USING (bucket_label, cell_id, vehicle_model)
    LEFT JOIN (SELECT bucket_label, cell_id, vehicle_model, stored_rows FROM current_rows)
        USING (bucket_label, cell_id, vehicle_model)
    UNION ALL BY NAME
    SELECT *, 0 AS appended_rows
    FROM current_rows ANTI JOIN merged_totals USING (bucket_label, cell_id, vehicle_model)
)
SELECT bucket_label, vehicle_model,
       sum(coalesce(stored_rows, 0) + appended_rows)::BIGINT AS version_rows,
       sum(appended_rows)::BIGINT AS appended_rows, count(*) AS cells,
       sum(coalesce(COLUMNS('_count'), 0))::BIGINT,
       sum(if(isfinite(demand), demand, 0)) AS demand, sum(coalesce(supply, 0))::BIGINT AS supply
FROM now
GROUP BY bucket_label, vehicle_model
