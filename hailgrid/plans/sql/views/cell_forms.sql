-- The proper id of every `cell_id` text in `cells` that names a level-15 cell in any form.
SELECT cell_id, id::VARCHAR AS proper_id
FROM (
    SELECT DISTINCT cell_id, trim(cell_id, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9a-fA-F]{9}')
                THEN try_cast('0x' || bare || '0000000' AS UBIGINT)
                WHEN regexp_full_match(bare, '\d+') THEN try_cast(bare AS UBIGINT) END AS id
    FROM cells
)
WHERE id >> 61 < 6 AND id % 2147483648 = 1073741824
