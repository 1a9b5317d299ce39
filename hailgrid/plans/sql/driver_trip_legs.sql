-- uses: reported_trips, position_faults
SELECT sender_id, trip_id,
       min(event_time) FILTER (is_timed) AS first_report,
       max(event_time) FILTER (is_timed) AS last_report,
       first(cell_id ORDER BY event_time, message_id) FILTER (is_stop) AS from_cell,
       last(cell_id ORDER BY event_time, message_id) FILTER (is_stop) AS to_cell,
       count(*) FILTER (NOT is_plausible) AS implausible_reports
FROM (
    SELECT *, abs(lag_seconds) <= 86400 AS is_timed,
           is_timed AND fault IS NULL AS is_plausible, is_plausible AND cell_id IS NOT NULL AS is_stop
    FROM reported_trips LEFT JOIN (SELECT message_id, fault FROM position_faults) USING (message_id)
    WHERE sender_id IS NOT NULL AND trip_id > 0
)
GROUP BY ALL
