-- uses: counted, reported_trips
WITH requests AS (
    SELECT message_id, event_id, cell_id, vehicle_model, event_time
    FROM counted
    WHERE kind = 'trip'
    QUALIFY row_number() OVER (PARTITION BY event_id, if(event_id IS NULL, message_id, NULL)
                               ORDER BY message_id) = 1
), followed AS (
    SELECT cell_id, vehicle_model, event_time::DATE AS event_date,
           CASE WHEN bool_or(status IN ('picked_up', 'completed')) THEN 'served'
                WHEN bool_or(status = 'cancelled') THEN 'cancelled'
                WHEN bool_or(status = 'expired') THEN 'expired' ELSE 'unresolved' END AS outcome,
           bool_or(trip_id IN (SELECT trip_id FROM reported_trips WHERE trip_id != 0)) AS is_reported,
           min((epoch_us(status_time) - epoch_us(event_time)) // 1000000)
               FILTER (status = 'picked_up' AND epoch_us(status_time) >= epoch_us(event_time)) AS wait
    FROM requests LEFT JOIN trip_updates ON request_id = event_id
    GROUP BY requests.message_id, cell_id, vehicle_model, event_time
)
SELECT cell_id, vehicle_model, event_date, count(*) AS requests,
       count(*) FILTER (outcome = 'served') AS served,
       count(*) FILTER (outcome = 'cancelled') AS cancelled,
       count(*) FILTER (outcome = 'expired') AS expired,
       count(*) FILTER (outcome = 'unresolved') AS unresolved,
       count(*) FILTER (outcome = 'served' AND is_reported) AS tracked,
       list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS p50_wait_seconds,
       list(wait ORDER BY wait)[(9 * count(wait) + 9) // 10] AS p90_wait_seconds
FROM followed
GROUP BY ALL
