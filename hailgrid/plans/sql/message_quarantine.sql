-- uses: decoded
SELECT stream, message_id, publish_time, outcome AS reason,
       outcome IN ('no_location', 'bad_location', 'bad_drivers') AS still_archived,
       count(*) AS deliveries, payload
FROM decoded
WHERE outcome NOT IN ('counted', 'not_free')
GROUP BY ALL
