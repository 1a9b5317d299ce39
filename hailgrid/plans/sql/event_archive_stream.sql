-- uses: new_groups
SELECT stream, vehicle_model, bucket_start, publish_window,
       printf('%s/%02d.json', folder,
              highest + row_number() OVER (PARTITION BY folder ORDER BY publish_window)) AS file_path,
       group_events AS event_count
FROM new_groups
