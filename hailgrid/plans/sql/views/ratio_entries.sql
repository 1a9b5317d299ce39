SELECT * FROM cell_ratios WHERE isfinite(ratio) AND cell_id IS NOT NULL
