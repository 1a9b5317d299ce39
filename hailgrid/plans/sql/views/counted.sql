-- uses: decoded, ratios
-- The counted events, each with what it adds to the four counts and with its cell's ratio.
SELECT decoded.*, (kind = 'free')::INT AS free, (kind = 'zero')::INT AS zero,
       (kind = 'nonzero')::INT AS nonzero, (kind = 'trip')::INT AS trip, coalesce(ratio, 1) AS ratio
FROM decoded LEFT JOIN ratios USING (cell_id)
WHERE is_counted
