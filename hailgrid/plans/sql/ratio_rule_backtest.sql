-- uses: ratio_paths
WITH rules AS (
    SELECT today.*, coalesce(ratio, 1) AS stored_ratio, (
               SELECT sum(trips) / nullif(sum(nonzero_opens), 0) FROM ratio_paths
               WHERE cell_id = today.cell_id AND bucket_date < today.bucket_date) AS running_ratio
    FROM ratio_paths AS today LEFT JOIN ratios USING (cell_id)
    WHERE nonzero_opens > 0
), judged AS (
    SELECT *, unnest(['stored', 'compounding', 'running']) AS rule,
           unnest([stored_ratio, ratio_before, coalesce(running_ratio, stored_ratio)]) AS ratio
    FROM rules
)
SELECT bucket_date, rule, count(*) AS cells, count(*) FILTER (ratio = 0) AS zero_ratio_cells,
       sum(trips)::BIGINT AS trips, sum(ratio * nonzero_opens) AS expected_trips,
       sum(abs(ratio * nonzero_opens - trips)) AS missed_trips
FROM judged
GROUP BY bucket_date, rule
