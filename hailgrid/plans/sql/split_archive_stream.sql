-- uses: new_groups
SELECT stream, vehicle_model, bucket_start, publish_window, part,
       printf('%s/%02d.json', folder, highest
              + row_number() OVER (PARTITION BY folder ORDER BY publish_window, part)) AS file_path,
       group_events, least(10, group_events - 10 * (part - 1)) AS event_count
FROM (SELECT *, unnest(generate_series(1, (group_events + 9) // 10)) AS part FROM new_groups)
