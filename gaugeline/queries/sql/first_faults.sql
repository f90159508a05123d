-- The first fault of each pair, unknown IDs included.
-- uses: first_file_faults, paired_files, allowed_pairs, sample_keys
SELECT batch_dir, file_name,
       CASE WHEN code <> 'ok' THEN code
            WHEN allowed IS NULL THEN 'unknown_type_method'
            WHEN sample_pk IS NULL THEN 'unknown_sample_system'
            ELSE 'ok' END AS code,
       row_no
FROM first_file_faults
JOIN paired_files USING (batch_dir, file_name)
LEFT JOIN allowed_pairs USING (type_id, method_id)
LEFT JOIN sample_keys USING (sample_id, system_id)
