-- uses: winning_sync_files, typed_records, scan_store
SELECT site_id, type_id, method_id, sample_pk, obs_time, obs_value, obs_error
FROM scan_store ANTI JOIN winning_sync_files USING (site_id, type_id)
UNION ALL
SELECT site_id, type_id, method_id, sample_pk, make_timestamptz(utc_second * 1000000),
       printf('%f', obs_value)::DOUBLE, printf('%f', obs_error)::DOUBLE
FROM winning_sync_files JOIN typed_records USING (batch_dir, file_name)
WHERE row_no > 0
