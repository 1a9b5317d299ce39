-- uses: archive_elements as payloads, described, usable
WITH recount AS (
    SELECT cell_id, bucket_start, vehicle_model, count(*) FILTER (kind = 'free') AS free,
           count(*) FILTER (kind = 'zero') AS zero, count(*) FILTER (kind = 'nonzero') AS nonzero,
           count(*) FILTER (kind = 'trip') AS trip
    FROM described
    WHERE is_counted
    GROUP BY ALL
)
SELECT cell_id, bucket_start, vehicle_model,
       CASE WHEN usable.free IS NULL THEN 'archive_only'
            WHEN recount.free IS NULL THEN 'table_only'
            WHEN (usable.free, usable.zero, usable.nonzero, usable.trip)
                 = (recount.free, recount.zero, recount.nonzero, recount.trip) THEN 'match'
            ELSE 'differs' END AS status,
       coalesce(usable.free, 0) - coalesce(recount.free, 0) AS free_gap,
       coalesce(usable.zero, 0) - coalesce(recount.zero, 0) AS zero_gap,
       coalesce(usable.nonzero, 0) - coalesce(recount.nonzero, 0) AS nonzero_gap,
       coalesce(usable.trip, 0) - coalesce(recount.trip, 0) AS trip_gap
FROM usable FULL JOIN recount USING (cell_id, bucket_start, vehicle_model)
WHERE recount.free IS NOT NULL OR bucket_start IN (SELECT path_time FROM files WHERE NOT is_stray)
