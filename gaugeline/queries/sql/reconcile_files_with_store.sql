-- uses: first_faults, attach_series, sample_keys, scan_store
SELECT batch_dir, file_name,
       count(*) FILTER (s.obs_value = r.obs_value AND s.obs_error = r.obs_error) AS equal_rows,
       count(*) FILTER (s.obs_value <> r.obs_value OR s.obs_error <> r.obs_error) AS differing_rows,
       count(r.obs_value) - count(s.obs_value) AS absent_rows,
       differing_rows + absent_rows = 0 AS in_store
FROM first_faults
LEFT JOIN attach_series r USING (batch_dir, file_name)
LEFT JOIN sample_keys USING (sample_id, system_id)
LEFT JOIN scan_store s USING (site_id, type_id, method_id, sample_pk, obs_time)
WHERE code = 'ok'
GROUP BY batch_dir, file_name
