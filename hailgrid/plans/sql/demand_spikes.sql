-- uses: usable
WITH days AS (
    SELECT cell_id, bucket_date, sum(demand) AS demand FROM usable GROUP BY ALL
), judged AS (
    SELECT *, bucket_date - unnest([1, 2, 3, 4, 5, 6, 7]) AS earlier_date
    FROM days
    WHERE bucket_date >= (SELECT min(bucket_date) + 7 FROM days)
)
SELECT judged.cell_id, judged.bucket_date, judged.demand, avg(coalesce(days.demand, 0)) AS baseline_mean,
       stddev_pop(coalesce(days.demand, 0)) AS baseline_stddev
FROM judged LEFT JOIN days ON days.cell_id = judged.cell_id AND days.bucket_date = earlier_date
GROUP BY judged.cell_id, judged.bucket_date, judged.demand
HAVING round(judged.demand, 6) >= 10
   AND round(judged.demand, 6) > round(baseline_mean + 3 * baseline_stddev, 6)
