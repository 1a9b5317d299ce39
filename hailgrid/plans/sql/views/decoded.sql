-- uses: messages as payloads, described
-- Every message with what became of it.
SELECT *, CASE WHEN document IS NULL THEN 'bad_json'
               WHEN json_type(document) != 'OBJECT' THEN 'not_object'
               WHEN NOT has_type THEN 'other_type'
               WHEN NOT is_event THEN 'bad_time'
               WHEN vehicle_model IS NULL THEN 'no_vehicle'
               WHEN coalesce(json_type(location_json), 'NULL') = 'NULL' THEN 'no_location'
               WHEN lat IS NULL THEN 'bad_location'
               WHEN kind IS NULL THEN if(stream = 'driver', 'not_free', 'bad_drivers')
               ELSE 'counted' END AS outcome
FROM described
