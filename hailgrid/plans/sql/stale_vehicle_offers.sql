-- uses: driver_reports
WITH entries AS (
    SELECT event_time, vehicle_model, unnest(json_extract(offers_json, '$[*]')) AS entry
    FROM (SELECT DISTINCT message_id, event_time, vehicle_model, offers_json
          FROM ride_events
          WHERE kind = 'nonzero' AND vehicle_model IS NOT NULL)
), offers AS (
    SELECT event_time, vehicle_model, list_reverse(json_extract(entry, '$.*'))[
               list_position(list_reverse(json_keys(entry)), 'id')]::VARCHAR AS id,
           if(regexp_full_match(id, '-?\d+'), try_cast(id AS BIGINT), NULL) AS driver_id
    FROM entries
), judged AS (
    SELECT event_time, vehicle_model, (
               SELECT CASE WHEN is_free THEN 'free' WHEN on_shift THEN 'busy' ELSE 'off' END
               FROM driver_reports AS report
               WHERE sender_id = driver_id
                 AND date_diff('second', report.event_time, offers.event_time) BETWEEN 0 AND 600
               ORDER BY report.event_time DESC, message_id DESC
               LIMIT 1) AS state
    FROM offers
    WHERE driver_id IS NOT NULL
)
SELECT event_time::DATE AS event_date, vehicle_model, count(*) AS offers,
       count(*) FILTER (state = 'free') AS free_offers, count(*) FILTER (state = 'busy') AS busy_offers,
       count(*) FILTER (state = 'off') AS off_offers, count(*) FILTER (state IS NULL) AS silent_offers
FROM judged
GROUP BY ALL
