-- The files that a load reads, with the name that their sidecar must have.
SELECT batch_dir, file_name, file_text, regexp_replace(file_name, '\.csv$', '.json') AS json_name
FROM landing_files
WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND file_text <> ''
