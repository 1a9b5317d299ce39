-- uses: ride_events
SELECT publish_window,
       count(DISTINCT (cell_id, bucket_start, vehicle_model)) FILTER (is_counted) AS version_rows,
       count(*) FILTER (is_counted) AS counted_events,
       count(DISTINCT (stream, bucket_start, vehicle_model)) AS files_written,
       count(*) AS archived_events
FROM ride_events
WHERE vehicle_model IS NOT NULL
GROUP BY publish_window
