-- uses: ride_events, driver_reports
WITH free AS (
    SELECT *, (SELECT arg_max({'cell_id': cell_id, 'model': vehicle_model}, (event_time, message_id))
               FROM driver_reports AS earlier
               WHERE NOT report.is_counted AND earlier.sender_id = report.sender_id
                 AND earlier.cell_id IS NOT NULL AND earlier.vehicle_model IS NOT NULL
                 AND date_diff('second', earlier.event_time, report.event_time) BETWEEN 0 AND 600
              ) AS last_whole
    FROM ride_events AS report
    WHERE kind = 'free'
)
SELECT coalesce(cell_id, last_whole.cell_id) AS cell_id, bucket_start,
       coalesce(vehicle_model, last_whole.model) AS vehicle_model,
       count(*) FILTER (is_counted) AS supply, count(last_whole) AS recovered_supply
FROM free
GROUP BY 1, 2, 3
HAVING recovered_supply > 0
