-- uses: driver_reports
WITH marked AS (
    SELECT *, (lag(is_free) OVER shift
               AND event_time <= lag(event_time) OVER shift + INTERVAL 600 SECOND) IS NOT TRUE AS is_start,
           if(lead(on_shift AND NOT is_free) OVER shift
              AND lead(event_time) OVER shift <= event_time + INTERVAL 600 SECOND,
              lead(event_time) OVER shift, NULL) AS busy_at
    FROM driver_reports
    WINDOW shift AS (PARTITION BY sender_id ORDER BY event_time, message_id)
), waits AS (
    SELECT first(cell_id ORDER BY event_time, message_id) AS cell_id,
           date_diff('second', min(event_time), max(busy_at)) AS seconds
    FROM (SELECT *, count_if(is_start) OVER (PARTITION BY sender_id ORDER BY event_time, message_id) AS run
          FROM marked WHERE is_free)
    GROUP BY sender_id, run
)
SELECT cell_id, count(*) AS waits, count(seconds) AS completed_waits, avg(seconds) AS mean_wait_seconds,
       max(seconds) AS longest_wait_seconds
FROM waits
WHERE cell_id IS NOT NULL
GROUP BY cell_id
