-- uses: files
SELECT stream, path_model AS vehicle_model, path_time::DATE AS bucket_date,
       sum(copies)::BIGINT AS source_files, sum(copies - 1)::BIGINT AS dropped_copies,
       sum(size)::BIGINT AS packed_elements, min(path_time) AS first_bucket, max(path_time) AS last_bucket
FROM (
    SELECT stream, path_model, path_time, file_text, len(elements) AS size, count(*) AS copies
    FROM files
    WHERE elements IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
