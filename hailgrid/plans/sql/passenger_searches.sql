-- uses: ride_events
WITH opens AS (
    SELECT DISTINCT message_id, sender_id, event_time, cell_id, kind, EXISTS (
               FROM ride_events AS trip
               WHERE trip.kind = 'trip' AND trip.sender_id = opened.sender_id
                 AND date_diff('second', opened.event_time, trip.event_time) BETWEEN 0 AND 600
           ) AS converted
    FROM ride_events AS opened
    WHERE stream = 'passenger' AND is_counted AND sender_id IS NOT NULL
), gaps AS (
    SELECT *, date_diff('second', lag(event_time) OVER in_order, event_time) AS gap
    FROM opens
    WINDOW in_order AS (PARTITION BY sender_id ORDER BY event_time, message_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER in_order AS search_number
    FROM gaps
    WINDOW in_order AS (PARTITION BY sender_id ORDER BY event_time, message_id)
)
SELECT sender_id, min(event_time) AS search_start, max(event_time) AS search_end,
       first(cell_id ORDER BY event_time, message_id) AS cell_id, count(*) AS opens,
       count(*) FILTER (kind = 'zero') AS zero_opens, bool_or(converted) AS booked
FROM numbered
GROUP BY sender_id, search_number
