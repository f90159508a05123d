-- The staged rows with known IDs, repeats included.
-- uses: staged_with_defaults, sample_keys
SELECT delivery_id, row_no, site_pk, type_pk, method_pk, sample_pk, obs_time, obs_value, obs_error, is_clean
FROM staged_with_defaults
JOIN sites USING (site_id)
JOIN obs_types USING (type_id)
JOIN obs_methods USING (method_id)
JOIN sample_keys USING (sample_id, system_id)
