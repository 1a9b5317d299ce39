-- uses: current_rows as cells, cell_forms
WITH repaired AS (
    SELECT *, coalesce(bucket_start, if(regexp_full_match(bucket_label, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
                                        try_strptime(bucket_label, '%Y-%m-%d %H:%M:%S'), NULL)) AS time,
           if(epoch(time)::BIGINT % 300 = 0 AND year(time) BETWEEN 1970 AND 2200,
              strftime(time, '%d-%m-%Y %H:%M:%S'), NULL) AS repaired_label
    FROM cells LEFT JOIN cell_forms USING (cell_id)
)
SELECT bucket_label, cell_id, vehicle_model, repaired_label, proper_id AS repaired_cell_id,
       CASE WHEN repaired_label IS NULL OR proper_id IS NULL THEN 'discard'
            WHEN EXISTS (FROM cells WHERE cells.bucket_label = repaired_label AND cells.cell_id = proper_id
                                      AND cells.vehicle_model = repaired.vehicle_model) THEN 'merge'
            ELSE 'rename' END AS action,
       coalesce(list_sum([free_driver_count, app_open_count_zero_vehicles,
                          app_open_count_nonzero_vehicles, trip_request_count]), 0)::BIGINT AS events
FROM repaired
WHERE repaired_label IS DISTINCT FROM bucket_label OR proper_id IS DISTINCT FROM cell_id
