-- uses: typed_records, paired_files, first_faults
SELECT batch_dir, file_name, regexp_extract_all(value_raw, '\(([^()]*)\)', 1)[-1] AS header_unit,
       unit_symbol AS catalog_unit,
       CASE WHEN obs_time IS NOT NULL THEN 'no_header'
            WHEN header_unit IS NULL THEN 'no_unit'
            WHEN header_unit <> unit_symbol THEN 'unit_differs'
            ELSE 'ok' END AS finding
FROM typed_records r
JOIN paired_files USING (batch_dir, file_name)
JOIN first_faults USING (batch_dir, file_name)
JOIN obs_types USING (type_id)
WHERE r.row_no = 0 AND code = 'ok'
