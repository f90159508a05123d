-- uses: observation_files, scan_csv_records, typed_records
SELECT batch_dir, file_name, row_no, 'csv_shape' AS code, NULL AS field_text FROM scan_csv_records WHERE NOT well_formed
UNION ALL
SELECT batch_dir, file_name, 0, 'csv_shape', NULL
FROM observation_files ANTI JOIN scan_csv_records USING (batch_dir, file_name)
UNION ALL
SELECT * FROM (
    SELECT batch_dir, file_name, row_no,
           unnest([time_fault, value_fault, error_fault]) AS code, unnest([time_raw, value_raw, error_raw])
    FROM typed_records
    WHERE row_no > 0
) WHERE code IS NOT NULL
