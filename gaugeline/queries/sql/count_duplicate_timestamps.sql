-- uses: observation_files, typed_records
SELECT batch_dir, file_name, count(utc_second) AS timed_rows,
       count(utc_second) - count(DISTINCT utc_second || ' ' || offset_minutes) AS duplicate_times,
       count(utc_second) - count(DISTINCT utc_second) AS sync_collisions
FROM observation_files
LEFT JOIN (SELECT * FROM typed_records WHERE row_no > 0) USING (batch_dir, file_name)
GROUP BY ALL
