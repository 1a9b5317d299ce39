WITH entries AS (
    SELECT cell_id, arg_min(ratio, entity_id) AS ratio, min(entity_id) AS entity_id, count(*) AS entries,
           count(DISTINCT ratio) > 1 AS conflicting
    FROM cell_ratios
    WHERE isfinite(ratio)
    GROUP BY cell_id
)
SELECT cell_id, coalesce(ratio, 1) AS ratio, entity_id, coalesce(entries.entries, 0) AS entries,
       coalesce(conflicting, false) AS conflicting,
       cell_id IN (SELECT cell_id FROM count_versions) AS in_use
FROM (SELECT cell_id FROM cell_ratios UNION SELECT cell_id FROM count_versions)
LEFT JOIN entries USING (cell_id)
WHERE cell_id IS NOT NULL
