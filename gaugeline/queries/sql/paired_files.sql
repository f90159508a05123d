-- Each observation file with what its sidecar says.
-- uses: observation_files, scan_sidecars
SELECT o.batch_dir, o.file_name, coalesce(s.code, 'missing_sidecar') AS sidecar_code,
       s.* EXCLUDE (batch_dir, file_name, code)
FROM observation_files o
LEFT JOIN scan_sidecars s ON s.batch_dir = o.batch_dir AND s.file_name = o.json_name
