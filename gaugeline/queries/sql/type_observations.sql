-- uses: typed_records
SELECT batch_dir, file_name, row_no, obs_time, offset_minutes, obs_value, obs_error,
       coalesce(time_fault, value_fault, error_fault, 'ok') AS code
FROM typed_records
WHERE row_no > 0
