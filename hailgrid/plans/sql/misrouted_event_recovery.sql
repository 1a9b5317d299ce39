-- uses: misrouted as payloads, described
SELECT found_in, message_id, stream AS belongs_to, deliveries, event_time, vehicle_model, cell_id, kind,
       is_counted AS countable
FROM described
