-- uses: usable, ratios
-- Each cell's days, with its ratio updated after every one.
WITH RECURSIVE days AS (
    SELECT cell_id, bucket_date, sum(trip)::BIGINT AS trips, sum(zero)::BIGINT AS zero_opens,
           sum(nonzero)::BIGINT AS nonzero_opens,
           row_number() OVER (PARTITION BY cell_id ORDER BY bucket_date) AS place
    FROM usable
    GROUP BY cell_id, bucket_date
), path AS (
    SELECT days.*, coalesce(ratio, 1) AS ratio_before FROM days LEFT JOIN ratios USING (cell_id)
    WHERE place = 1
    UNION ALL
    SELECT days.*, if(path.nonzero_opens = 0, ratio_before, ratio_before * path.trips / path.nonzero_opens)
    FROM path JOIN days ON days.cell_id = path.cell_id AND days.place = path.place + 1
)
SELECT * EXCLUDE (place),
       if(nonzero_opens = 0, ratio_before, ratio_before * trips / nonzero_opens) AS ratio_after,
       trips + ratio_before * zero_opens AS demand
FROM path
