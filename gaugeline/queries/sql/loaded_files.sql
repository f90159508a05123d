-- The files that a load gets through in each mode, with their series.
-- uses: select_loadable_files, paired_files, sample_keys, count_duplicate_timestamps
SELECT batch_dir, file_name, load_mode, site_id, type_id, method_id, sample_pk, timed_rows AS data_rows
FROM select_loadable_files
JOIN paired_files USING (batch_dir, file_name)
JOIN count_duplicate_timestamps USING (batch_dir, file_name)
JOIN sample_keys USING (sample_id, system_id)
WHERE status = 'loaded'
