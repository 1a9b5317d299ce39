-- uses: running_totals
SELECT cell_id, bucket_start, vehicle_model, min(publish_window) FILTER (is_short) AS alert_window,
       arg_min(running_demand, publish_window) FILTER (is_short) AS demand,
       arg_min(free, publish_window) FILTER (is_short) AS supply,
       NOT arg_max(is_short, publish_window) AS cleared
FROM (SELECT *, trip + ratio * zero AS running_demand, round(running_demand - free, 6) >= 2 AS is_short
      FROM running_totals)
GROUP BY ALL
HAVING bool_or(is_short)
