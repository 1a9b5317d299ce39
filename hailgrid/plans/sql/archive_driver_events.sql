-- uses: archive_elements as payloads, described
WITH reports AS (
    SELECT *, list_select(
               list_reverse(json_extract(body_json, '$.*')),
               [coalesce(list_position(list_reverse(json_keys(body_json)), name), 0)
                FOR name IN ['driver', 'currentTrip', 'shiftStartedAt', 'profileStatus']]) AS body
    FROM described
    WHERE is_event AND stream = 'driver'
), spelled AS (
    SELECT *, [if(regexp_full_match(member::VARCHAR, '-?\d+'), try_cast(member::VARCHAR AS BIGINT), NULL)
               FOR member IN [list_reverse(json_extract(body[1], '$.*'))[
                                  list_position(list_reverse(json_keys(body[1])), 'id')], body[2]]] AS ids
    FROM reports
)
SELECT file_path, position, event_id, event_time, vehicle_model, on_shift, status, ids[1] AS driver_id,
       ids[2] AS current_trip,
       if(regexp_full_match(body[3] ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
          try_strptime(body[3] ->> '$', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS shift_started_at,
       readings[1] AS lat, readings[2] AS lng, readings[3] AS accuracy, readings[4] AS bearing,
       readings[5] AS speed,
       list_bool_and([list_reverse(json_extract(body[4], '$.*'))[
                          list_position(list_reverse(json_keys(body[4])), name)]::VARCHAR
                      IS NOT DISTINCT FROM 'true'
                      FOR name IN ['companyValid', 'driverMapValid', 'driverValid', 'motorModelValid',
                                   'taxiValid']]) AS profile_valid
FROM spelled
