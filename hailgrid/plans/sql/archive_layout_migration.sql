-- uses: files
SELECT file_path AS old_path,
       printf('%s-events/%s/%s/%02d.json', stream, path_model, strftime(path_time, '%Y/%m/%d/%H-%M-%S'),
              coalesce(max(file_number) FILTER (layout = 'current') OVER target, -1)
              + count(*) FILTER (layout = 'old') OVER (target ORDER BY file_number, file_path)) AS new_path,
       strlen(file_text) AS total_bytes
FROM files
WHERE NOT is_stray
WINDOW target AS (PARTITION BY stream, path_model, path_time)
QUALIFY layout = 'old'
