-- uses: driver_reports
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER shift + INTERVAL 600 SECOND, true) AS is_start
    FROM driver_reports
    WHERE on_shift
    WINDOW shift AS (PARTITION BY sender_id ORDER BY event_time, message_id)
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY sender_id ORDER BY event_time, message_id) AS number
    FROM marked
)
SELECT sender_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reports,
       count(*) FILTER (is_free) AS free_reports, count(DISTINCT cell_id) AS cells_visited
FROM numbered
GROUP BY sender_id, number
