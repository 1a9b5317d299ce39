-- uses: counted
WITH opens AS (
    SELECT DISTINCT message_id, event_time, vehicle_model, lat, lng FROM counted WHERE kind = 'zero'
), nearest AS (
    SELECT opens.message_id, report.message_id AS driver_message_id, report.sender_id AS driver_id,
           2 * 6371008.8 * asin(sqrt(least(greatest(
               sin(radians(report.lat - opens.lat) / 2) ** 2 + cos(radians(report.lat))
               * cos(radians(opens.lat)) * sin(radians(report.lng - opens.lng) / 2) ** 2, 0), 1)))
               AS distance_m,
           date_diff('second', report.event_time, opens.event_time) AS age_seconds
    FROM opens
    JOIN counted AS report
      ON report.kind = 'free' AND report.vehicle_model = opens.vehicle_model
     AND report.event_time BETWEEN opens.event_time - INTERVAL 300 SECOND AND opens.event_time
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY opens.message_id
                               ORDER BY round(distance_m, 3), report.message_id) = 1
)
SELECT * FROM (SELECT message_id FROM opens) LEFT JOIN nearest USING (message_id)
