-- uses: attach_series, first_faults, sample_keys, scan_store
SELECT site_id, type_id, method_id, sample_pk, obs_time, obs_value, obs_error
FROM (
    SELECT r.*, sample_pk
    FROM attach_series r JOIN first_faults USING (batch_dir, file_name) JOIN sample_keys USING (sample_id, system_id)
    WHERE code = 'ok'
    UNION ALL BY NAME
    SELECT * FROM scan_store
)
QUALIFY row_number() OVER (PARTITION BY site_id, type_id, method_id, sample_pk, obs_time
                           ORDER BY batch_dir DESC NULLS LAST, file_name DESC, row_no DESC) = 1
