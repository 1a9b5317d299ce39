-- uses: ride_events
WITH RECURSIVE nodes AS (
    SELECT stream, row_number() OVER () AS event, publish_time, NULL::VARCHAR AS json_path,
           document AS value
    FROM ride_events
    UNION ALL
    SELECT stream, event, publish_time,
           unnest([concat_ws('.', json_path, name) FOR name IN json_keys(value)]
                  || [json_path || '[]' FOR element IN json_extract(value, '$[*]')]),
           unnest(list_select(list_reverse(json_extract(value, '$.*')),
                              [list_position(list_reverse(json_keys(value)), name)
                               FOR name IN json_keys(value)]) || json_extract(value, '$[*]'))
    FROM nodes
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT stream, json_path,
       CASE coalesce(json_type(value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(DISTINCT event) AS event_count, count(DISTINCT event) / any_value(stream_events) AS share,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM nodes JOIN (SELECT stream, count(*) AS stream_events FROM ride_events GROUP BY ALL) USING (stream)
WHERE json_path IS NOT NULL
GROUP BY ALL
