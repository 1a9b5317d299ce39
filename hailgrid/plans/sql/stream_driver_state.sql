-- uses: driver_reports
SELECT sender_id, event_time, vehicle_model, on_shift, status, is_free,
       first_value(cell_id IGNORE NULLS) OVER newest_first AS cell_id,
       first_value(if(cell_id IS NULL, NULL, event_time) IGNORE NULLS) OVER newest_first AS located_at
FROM driver_reports
WHERE event_time <= publish_time + INTERVAL 86400 SECOND
WINDOW newest_first AS (PARTITION BY sender_id ORDER BY event_time DESC, message_id DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER newest_first = 1
