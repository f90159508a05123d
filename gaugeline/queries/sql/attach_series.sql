-- uses: type_observations, paired_files, first_file_faults
SELECT batch_dir, file_name, r.row_no, site_id, type_id, method_id, sample_id, system_id, obs_time, obs_value, obs_error
FROM type_observations r
JOIN paired_files USING (batch_dir, file_name)
JOIN first_file_faults f USING (batch_dir, file_name)
WHERE f.code = 'ok'
