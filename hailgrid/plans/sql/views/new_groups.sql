-- uses: ride_events
-- The events of each folder and publish window, and the highest file number that the folder holds.
WITH flushes AS (
    SELECT stream, vehicle_model, bucket_start, publish_window, count(*) AS group_events,
           concat_ws('/', stream || '-events',
                     CASE WHEN vehicle_model = '' THEN NULL
                          WHEN strlen(vehicle_model) > 255 OR regexp_matches(
                              vehicle_model, '(^|/)((\.{0,2}|\d{2,9}\.json)(/|$)|%~)|\x00')
                          THEN 'sha256-' || sha256(vehicle_model) ELSE vehicle_model END,
                     strftime(bucket_start, '%Y/%m/%d/%H-%M-%S')) AS folder
    FROM ride_events
    WHERE vehicle_model IS NOT NULL
    GROUP BY ALL
), taken AS (
    SELECT regexp_replace(file_path, '/\d{2,9}\.json$', '') AS folder,
           max(regexp_extract(file_path, '/(\d{2,9})\.json$', 1)::BIGINT) AS highest
    FROM archive_files
    WHERE regexp_matches(file_path, '/\d{2,9}\.json$')
    GROUP BY ALL
)
SELECT flushes.*, coalesce(highest, -1) AS highest FROM flushes LEFT JOIN taken USING (folder)
