-- uses: usable
SELECT bucket_date, vehicle_model, key_count, revised_keys,
       seconds[(50 * key_count + 99) // 100] AS p50_seconds,
       seconds[(95 * key_count + 99) // 100] AS p95_seconds, seconds[-1] AS max_seconds
FROM (
    SELECT bucket_date, vehicle_model, count(*) AS key_count, count(*) FILTER (revised) AS revised_keys,
           list_sort(list((floor(insertion_time / 1000000) - epoch(bucket_start) - 300)::BIGINT)) AS seconds
    FROM usable
    GROUP BY ALL
)
