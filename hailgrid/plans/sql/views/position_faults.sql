-- uses: ride_events
WITH reports AS (
    SELECT DISTINCT message_id, sender_id, event_time, lat, lng,
           CASE WHEN lat = 0 AND lng = 0 THEN 'no_fix'
                WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'out_of_range' END AS fault
    FROM ride_events
    WHERE stream = 'driver' AND sender_id IS NOT NULL AND lat IS NOT NULL
), steps AS (
    SELECT *, count(*) OVER (PARTITION BY sender_id, floor(lat), floor(lng)) AS nearby,
           2 * 6371008.8 * asin(sqrt(
               sin(radians(lat - lag(lat) OVER route) / 2) ** 2 + cos(radians(lat))
               * cos(radians(lag(lat) OVER route)) * sin(radians(lng - lag(lng) OVER route) / 2) ** 2
           )) AS metres,
           if(metres > 1000 + 60 * date_diff('second', lag(event_time) OVER route, event_time),
              metres, NULL) AS jump_in
    FROM reports
    WHERE fault IS NULL
    WINDOW route AS (PARTITION BY sender_id ORDER BY event_time, message_id)
), neighbours AS (
    SELECT *, lead(jump_in) OVER route AS jump_out,
           if(jump_in IS NULL, NULL, nearby - lag(nearby) OVER route) AS over_previous,
           if(jump_out IS NULL, NULL, nearby - lead(nearby) OVER route) AS over_next
    FROM steps
    WINDOW route AS (PARTITION BY sender_id ORDER BY event_time, message_id)
)
SELECT message_id, sender_id, event_time, lat, lng, 'jump' AS fault,
       least(jump_in, jump_out) AS jump_metres
FROM neighbours
WHERE over_previous < 0 OR over_next < 0 OR (over_previous = 0 AND over_next = 0)
UNION ALL
SELECT *, NULL FROM reports WHERE fault IS NOT NULL
