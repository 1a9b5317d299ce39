-- uses: driver_reports
SELECT sender_id, lag(cell_id) OVER route AS from_cell, cell_id AS to_cell,
       is_free AND lag(is_free) OVER route AS is_free_move,
       date_diff('second', lag(event_time) OVER route, event_time) AS seconds
FROM driver_reports
WHERE cell_id IS NOT NULL
WINDOW route AS (PARTITION BY sender_id ORDER BY event_time, message_id)
QUALIFY from_cell != to_cell AND seconds <= 600
