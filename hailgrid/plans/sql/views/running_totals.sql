-- uses: counted
-- Each key's counts after every publish window that adds to it.
SELECT bucket_label, bucket_start, cell_id, vehicle_model, publish_window, ratio,
       sum(sum(free)) OVER so_far::BIGINT AS free, sum(sum(zero)) OVER so_far::BIGINT AS zero,
       sum(sum(nonzero)) OVER so_far::BIGINT AS nonzero, sum(sum(trip)) OVER so_far::BIGINT AS trip
FROM counted
GROUP BY bucket_label, bucket_start, cell_id, vehicle_model, publish_window, ratio
WINDOW so_far AS (PARTITION BY bucket_label, cell_id, vehicle_model ORDER BY publish_window)
