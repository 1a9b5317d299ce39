-- uses: driver_reports
WITH spans AS (
    SELECT *, date_diff('second', event_time, lead(event_time) OVER shift) AS gap,
           if(gap <= 600, gap, 0) AS seconds
    FROM driver_reports
    WINDOW shift AS (PARTITION BY sender_id ORDER BY event_time, message_id)
)
SELECT sender_id, event_time::DATE AS event_date, count(*) AS reports,
       sum(if(is_free, seconds, 0))::BIGINT AS free_seconds,
       sum(if(on_shift AND NOT is_free, seconds, 0))::BIGINT AS busy_seconds,
       sum(if(on_shift, 0, seconds))::BIGINT AS off_seconds,
       busy_seconds / nullif(free_seconds + busy_seconds, 0) AS utilisation
FROM spans
GROUP BY sender_id, event_date
