-- uses: counted
WITH RECURSIVE days AS (
    SELECT cell_id, publish_time::DATE AS publish_date, ratio, sum(trip) AS trips, sum(nonzero) AS opens,
           row_number() OVER (PARTITION BY cell_id ORDER BY publish_date) AS place
    FROM counted
    GROUP BY cell_id, publish_date, ratio
), path AS (
    SELECT * FROM days WHERE place = 1
    UNION ALL
    SELECT days.* REPLACE (if(path.opens = 0, path.ratio, path.ratio * path.trips / path.opens) AS ratio)
    FROM path JOIN days ON days.cell_id = path.cell_id AND days.place = path.place + 1
), totals AS (
    SELECT cell_id, bucket_start, vehicle_model, sum(free)::BIGINT AS free_driver_count,
           sum(zero)::BIGINT AS app_open_count_zero_vehicles,
           sum(nonzero)::BIGINT AS app_open_count_nonzero_vehicles,
           sum(trip)::BIGINT AS trip_request_count, max(publish_time)::DATE AS last_publish_date
    FROM counted
    GROUP BY ALL
)
SELECT totals.*, ratio AS ratio_used, trip_request_count + ratio * app_open_count_zero_vehicles AS demand,
       free_driver_count AS supply
FROM totals JOIN path ON path.cell_id = totals.cell_id AND publish_date = last_publish_date
