-- uses: driver_reports
WITH clocks AS (
    SELECT sender_id, event_time, floor(try_cast(created AS DECIMAL(38, 12)))::HUGEINT AS nanoseconds
    FROM driver_reports
    WHERE regexp_full_match(created, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
), drivers AS (
    SELECT sender_id, count(*) AS event_count,
           list_sort(list((epoch(event_time)::BIGINT - nanoseconds // 1000000000)::BIGINT)) AS offsets
    FROM clocks
    WHERE nanoseconds >= 0 AND nanoseconds // 1000000000 <= 7289654399
    GROUP BY sender_id
)
SELECT sender_id, event_count, offsets[(event_count + 1) // 2] AS median_offset, offsets[1] AS min_offset,
       offsets[-1] AS max_offset,
       CASE WHEN abs(median_offset) <= 60 THEN 'ok'
            WHEN list_min([abs(median_offset - step) FOR step IN range(-50400, 50401, 1800)]) <= 60
            THEN 'zone' ELSE 'drift' END AS verdict
FROM drivers
