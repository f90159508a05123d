-- The last row that an upsert of the landing area writes for each key.
-- uses: loaded_files, type_observations
SELECT site_id, type_id, method_id, sample_pk, obs_time, obs_value, obs_error
FROM loaded_files JOIN type_observations USING (batch_dir, file_name)
WHERE load_mode = 'upsert'
QUALIFY row_number() OVER (PARTITION BY site_id, type_id, method_id, sample_pk, obs_time
                           ORDER BY batch_dir DESC, file_name DESC, row_no DESC) = 1
