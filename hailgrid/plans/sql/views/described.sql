-- Each row of `payloads` read as an event of its stream. Names are looked up from the end of their
-- object, since the last of a repeated name counts.
WITH parsed AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, which standard JSON does not.
    SELECT *, if(json_valid(payload) AND NOT regexp_matches(
                     regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
                 payload, NULL)::JSON AS document
    FROM payloads
), top_members AS (
    SELECT *, list_select(
               list_reverse(json_extract(document, '$.*')),
               [coalesce(list_position(list_reverse(json_keys(document)), name), 0)
                FOR name IN ['type', 'id', 'createdAt', 'created_at', 'body']]) AS top
    FROM parsed
), body_members AS (
    SELECT *, top[1] AS type_json, top[2] AS id_json, top[3] AS created_json, top[5] AS body_json,
           list_select(
               list_reverse(json_extract(top[5], '$.*')),
               [coalesce(list_position(list_reverse(json_keys(top[5])), name), 0)
                FOR name IN ['lastUpdatedAt', 'status', 'shiftIn', 'availableDrivers', 'vehicleModel',
                             'vehicle_type', 'location', 'passengerLocation', 'pickup']]) AS body
    FROM top_members
), picked AS (
    SELECT * EXCLUDE (top, body), body[2] AS status_json, body[3] AS shift_json, body[4] AS offers_json,
           (CASE stream WHEN 'driver' THEN body[1] WHEN 'passenger' THEN top[3] ELSE top[4] END)
               ->> '$' AS clock,
           if(stream = 'trip', body[6], body[5]) AS model_json,
           CASE stream WHEN 'driver' THEN body[7] WHEN 'passenger' THEN body[8] ELSE json_extract(
               list_reverse(json_extract(body[9], '$.*'))[
                   list_position(list_reverse(json_keys(body[9])), 'location')], '$[0]')
           END AS location_json
    FROM body_members
), spelled AS (
    SELECT *, [if(regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                  AND isfinite(try_cast(text AS DOUBLE)), text, NULL)
               FOR text IN [clock] || coalesce(list_select(
                   list_reverse(json_extract_string(location_json, '$.*')),
                   [coalesce(list_position(list_reverse(json_keys(location_json)), name), 0)
                    FOR name IN ['lat', 'lng', 'accuracy', 'bearing', 'speed']]), [])] AS numbers
    FROM picked
), timed AS (
    SELECT * EXCLUDE (numbers), numbers[2:]::DOUBLE[] AS readings,
           coalesce((type_json ->> '$') = CASE stream WHEN 'driver' THEN 'DriverStatusChanged'
                    WHEN 'passenger' THEN 'driver_requested' ELSE 'trip_created' END, false) AS has_type,
           CASE WHEN stream != 'driver' AND numbers[1]::DOUBLE >= 0
                THEN floor(try_cast(numbers[1] AS DECIMAL(38, 12)))::HUGEINT
                     // if(stream = 'trip', 1000, 1000000000)
                WHEN stream = 'driver' AND regexp_full_match(clock, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN epoch(try_strptime(clock, '%Y-%m-%dT%H:%M:%SZ'))::HUGEINT
           END AS clock_second
    FROM spelled
), typed AS (
    SELECT *, coalesce(has_type AND clock_second BETWEEN 0 AND 7289654399, false) AS is_event,
           make_timestamp(if(is_event, clock_second, NULL)::BIGINT * 1000000) AS event_time,
           time_bucket(INTERVAL 300 SECOND, event_time) AS bucket_start,
           strftime(bucket_start, '%d-%m-%Y %H:%M:%S') AS bucket_label,
           if(json_type(id_json) = 'VARCHAR', id_json ->> '$', NULL) AS event_id,
           if(json_type(status_json) = 'VARCHAR', status_json ->> '$', NULL) AS status,
           coalesce(shift_json::VARCHAR, 'null')
               NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS on_shift,
           if(is_event AND regexp_matches(model_json::VARCHAR, '^("|-?\d+$)'),
              model_json ->> '$', NULL) AS vehicle_model,
           if(is_event AND readings[2] IS NOT NULL, readings[1], NULL) AS lat,
           if(is_event AND readings[1] IS NOT NULL, readings[2], NULL) AS lng,
           CASE WHEN NOT is_event THEN NULL
                WHEN stream = 'trip' THEN 'trip'
                WHEN stream = 'driver' THEN if(on_shift AND status = 'F', 'free', NULL)
                WHEN coalesce(offers_json::VARCHAR, 'null') IN ('null', '[]') THEN 'zero'
                WHEN json_type(offers_json) = 'ARRAY' THEN 'nonzero'
           END AS kind,
           kind IS NOT NULL AND vehicle_model IS NOT NULL AND lat IS NOT NULL AS is_counted
    FROM timed
), points AS (
    SELECT *, cos(radians(lng)) * cos(radians(lat)) AS x, sin(radians(lng)) * cos(radians(lat)) AS y,
           sin(radians(lat)) AS z,
           CASE WHEN abs(x) > abs(y) AND abs(x) > abs(z) THEN if(x < 0, 3, 0)
                WHEN abs(y) > abs(z) THEN if(y < 0, 4, 1)
                WHEN lat IS NOT NULL THEN if(z < 0, 5, 2) END::BIGINT AS face
    FROM typed
), squares AS (
    SELECT *, [least(floor(32768 * if(w >= 0, sqrt(1 + 3 * abs(w)) / 2, 1 - sqrt(1 + 3 * abs(w)) / 2)),
                     32767)::BIGINT
               FOR w IN [[y / x, z / x], [-x / y, z / y], [-x / z, -y / z],
                         [z / x, y / x], [z / y, -x / y], [-y / z, -x / z]][face + 1]] AS square
    FROM points
)
-- One step of the Hilbert curve per level. The list holds position * 4 + next orientation, by
-- orientation and quadrant.
SELECT * EXCLUDE (x, y, z, face, square), (((list_reduce(
           range(14, -1, -1),
           lambda state, k: (state >> 2) * 16 + [1, 4, 15, 8, 0, 14, 5, 9, 10, 13, 6, 3, 11, 7, 12, 2][
               (state & 3) * 4 + ((square[1] >> k) & 1) * 2 + ((square[2] >> k) & 1) + 1],
           face * 4 + face % 2) >> 2) * 2 + 1)::HUGEINT << 30)::VARCHAR AS cell_id
FROM squares
