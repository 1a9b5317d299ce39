-- uses: ratio_entries
-- The entry that answers for each cell.
SELECT cell_id, arg_min(ratio, entity_id) AS ratio FROM ratio_entries GROUP BY cell_id
