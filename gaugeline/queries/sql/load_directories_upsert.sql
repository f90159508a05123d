-- uses: upserted_file_rows, scan_store
SELECT * FROM upserted_file_rows
UNION ALL
SELECT site_id, type_id, method_id, sample_pk, obs_time, obs_value, obs_error
FROM scan_store ANTI JOIN upserted_file_rows USING (site_id, type_id, method_id, sample_pk, obs_time)
