-- uses: usable
WITH hours AS (
    SELECT cell_id, bucket_date, isodow(bucket_date)::INT AS day_of_week,
           hour(bucket_start)::INT AS bucket_hour, sum(demand) AS demand, sum(supply) AS supply
    FROM usable
    GROUP BY ALL
), weekdays AS (
    SELECT day_of_week, count(DISTINCT bucket_date) AS table_days FROM hours GROUP BY ALL
)
SELECT cell_id, day_of_week, bucket_hour, table_days, count(*) AS active_days,
       sum(demand) / table_days AS mean_demand, sum(supply) / table_days AS mean_supply,
       max(demand) AS peak_demand
FROM hours JOIN weekdays USING (day_of_week)
GROUP BY cell_id, day_of_week, bucket_hour, table_days
