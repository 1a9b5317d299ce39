-- uses: files
SELECT folder, stream, layout, path_model AS vehicle_model, path_time AS bucket_start, count(*) AS files,
       count(*) FILTER (elements IS NULL) AS unreadable_files,
       coalesce(sum(len(elements)), 0)::BIGINT AS elements, sum(strlen(file_text))::BIGINT AS total_bytes,
       max(written_at) AS last_written, printf('%02d.json', max(file_number) + 1) AS next_file_name
FROM files
WHERE NOT is_stray
GROUP BY ALL
