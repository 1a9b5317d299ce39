-- uses: ride_events
SELECT stream, event_id, count(*) AS deliveries, count(DISTINCT message_id) AS message_ids,
       count(DISTINCT payload) AS payload_variants,
       CASE message_ids WHEN 1 THEN 'redelivered' WHEN deliveries THEN 'republished' ELSE 'both' END
           AS cause,
       min(publish_time) AS first_published, max(publish_time) AS last_published,
       greatest(count(*) FILTER (is_counted) - 1, 0) AS extra_counted
FROM ride_events
WHERE event_id IS NOT NULL
GROUP BY stream, event_id
HAVING deliveries > 1
