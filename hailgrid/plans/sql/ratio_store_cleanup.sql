-- uses: ratio_entries as cells, cell_forms
SELECT entity_id, proper_id AS cell_id, ratio, proper_id != cells.cell_id AS recovered,
       count(*) OVER (PARTITION BY proper_id) - 1 AS dropped_entries
FROM cells JOIN cell_forms USING (cell_id)
QUALIFY row_number() OVER (PARTITION BY proper_id ORDER BY recovered, entity_id) = 1
