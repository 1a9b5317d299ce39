-- uses: archive_elements as payloads, described
WITH contents AS (
    SELECT file_path, count(*) FILTER (vehicle_model IS NULL) AS foreign_count,
           count(vehicle_model) FILTER (vehicle_model != path_model OR bucket_start != path_time)
               AS misfiled_count
    FROM described
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN is_stray THEN 'stray'
            WHEN elements IS NULL THEN 'unreadable'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN row_number() OVER (PARTITION BY folder, file_text ORDER BY file_number, file_path) > 1
            THEN 'copy'
            WHEN foreign_count > 0 THEN 'foreign'
            WHEN misfiled_count > 0 THEN 'misfiled' END AS problem,
       if(elements IS NULL, NULL, coalesce(foreign_count, 0)) AS foreign_elements,
       if(elements IS NULL, NULL, coalesce(misfiled_count, 0)) AS misfiled_events
FROM files LEFT JOIN contents USING (file_path)
QUALIFY problem IS NOT NULL
