-- uses: driver_reports
WITH spells AS (
    SELECT *, lead(event_time) OVER (PARTITION BY sender_id ORDER BY event_time, message_id) AS next_time
    FROM driver_reports
    QUALIFY is_counted AND date_diff('second', event_time, next_time) <= 600
), each_second AS (
    SELECT cell_id, vehicle_model, unnest(range(event_time, next_time, INTERVAL 1 SECOND)) AS moment
    FROM spells
)
SELECT cell_id, time_bucket(INTERVAL 300 SECOND, moment) AS bucket_start, vehicle_model,
       count(*) AS free_seconds, count(*) / 300 AS mean_free_drivers
FROM each_second
GROUP BY ALL
