-- uses: version_chains
SELECT * EXCLUDE (copies, version_number), sum(copies) OVER chain::BIGINT AS stored_rows,
       min(insertion_time) OVER chain < insertion_time AS revised,
       if(regexp_full_match(bucket_label, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
          AND bucket_label[7:10] != '0000',
          try_strptime(bucket_label, '%d-%m-%Y %H:%M:%S'), NULL) AS bucket_start
FROM version_chains
WINDOW chain AS (PARTITION BY bucket_label, cell_id, vehicle_model)
QUALIFY version_number = max(version_number) OVER chain
