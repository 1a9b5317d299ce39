-- uses: messages
-- The messages whose type names another stream, as payloads of that stream.
WITH parsed AS (
    SELECT *, if(json_valid(payload) AND NOT regexp_matches(
                     regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
                 payload, NULL)::JSON AS document
    FROM messages
)
SELECT parsed.stream AS found_in, message_id, payload, proper.stream, count(*) AS deliveries
FROM parsed
JOIN (VALUES ('driver', 'DriverStatusChanged'), ('passenger', 'driver_requested'),
             ('trip', 'trip_created')) AS proper(stream, event_type)
  ON event_type = list_reverse(json_extract_string(document, '$.*'))[
         list_position(list_reverse(json_keys(document)), 'type')]
WHERE parsed.stream != proper.stream
GROUP BY ALL
