-- uses: usable
SELECT bucket_date, vehicle_model,
       row_number() OVER (PARTITION BY bucket_date, vehicle_model
                          ORDER BY round(sum(demand - supply), 6) DESC, cell)::INT AS place,
       cell_id, rtrim(lower(lpad(hex(cell_id::UBIGINT), 16, '0')), '0') AS cell_token,
       sum(demand - supply) AS unmet_demand, count(*) AS short_buckets
FROM usable
WHERE demand > supply
GROUP BY bucket_date, vehicle_model, cell_id, cell
QUALIFY place <= 10
