-- uses: archive_elements as payloads, described
WITH originals AS (
    SELECT file_path, written_at
    FROM files
    QUALIFY row_number() OVER (PARTITION BY stream, path_model, path_time, file_text
                               ORDER BY file_number, file_path) = 1
), flushes AS (
    SELECT stream, vehicle_model, bucket_start, count(*) AS events,
           time_bucket(INTERVAL 300 SECOND, written_at) AS publish_window,
           concat_ws('/', stream || '-events',
                     CASE WHEN vehicle_model = '' THEN NULL
                          WHEN strlen(vehicle_model) > 255 OR regexp_matches(
                              vehicle_model, '(^|/)((\.{0,2}|\d{2,9}\.json)(/|$)|%~)|\x00')
                          THEN 'sha256-' || sha256(vehicle_model) ELSE vehicle_model END,
                     strftime(bucket_start, '%Y/%m/%d/%H-%M-%S')) AS folder
    FROM described JOIN originals USING (file_path)
    WHERE vehicle_model IS NOT NULL
    GROUP BY ALL
)
SELECT stream, vehicle_model, bucket_start, publish_window,
       printf('%s/%02d.json', folder,
              row_number() OVER (PARTITION BY folder ORDER BY publish_window, before) - 1) AS file_path,
       least(50000, events - before) AS event_count
FROM (SELECT *, unnest(range(0, events, 50000)) AS before FROM flushes)
