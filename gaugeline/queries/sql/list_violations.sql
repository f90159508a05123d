-- uses: list_rejected_fields, paired_files, count_duplicate_timestamps, allowed_pairs, sample_keys
SELECT batch_dir, file_name, code, count(*) AS occurrences, min(row_no) AS first_row_no
FROM list_rejected_fields GROUP BY ALL
UNION ALL
SELECT batch_dir, file_name, sidecar_code, 1, NULL FROM paired_files WHERE sidecar_code <> 'ok'
UNION ALL
SELECT batch_dir, file_name, 'duplicate_time', duplicate_times, NULL
FROM count_duplicate_timestamps WHERE duplicate_times > 0
UNION ALL
SELECT batch_dir, file_name, 'unknown_type_method', 1, NULL
FROM paired_files ANTI JOIN allowed_pairs USING (type_id, method_id) WHERE sidecar_code = 'ok'
UNION ALL
SELECT batch_dir, file_name, 'unknown_sample_system', 1, NULL
FROM paired_files ANTI JOIN sample_keys USING (sample_id, system_id) WHERE sidecar_code = 'ok'
