-- The first fault of each pair that can be found without the catalog.
-- uses: paired_files, scan_csv_records, type_observations, count_duplicate_timestamps
WITH shapes AS (
    SELECT batch_dir, file_name, count(*) AS records, min(row_no) FILTER (NOT well_formed) AS shape_row
    FROM scan_csv_records GROUP BY ALL
), fields AS (
    SELECT batch_dir, file_name, min(row_no) AS field_row, arg_min(code, row_no) AS field_code
    FROM type_observations WHERE code <> 'ok' GROUP BY ALL
)
SELECT batch_dir, file_name,
       CASE WHEN sidecar_code <> 'ok' THEN sidecar_code
            WHEN records IS NULL OR shape_row IS NOT NULL THEN 'csv_shape'
            WHEN field_code IS NOT NULL THEN field_code
            WHEN duplicate_times > 0 THEN 'duplicate_time'
            ELSE 'ok' END AS code,
       CASE WHEN sidecar_code <> 'ok' THEN NULL
            WHEN records IS NULL THEN 0
            ELSE coalesce(shape_row, field_row) END AS row_no
FROM paired_files
JOIN count_duplicate_timestamps USING (batch_dir, file_name)
LEFT JOIN shapes USING (batch_dir, file_name)
LEFT JOIN fields USING (batch_dir, file_name)
