-- uses: observation_files
SELECT o.batch_dir, o.file_name, j.file_name AS sidecar_name,
       (row_number() OVER (PARTITION BY o.batch_dir ORDER BY o.file_name))::INTEGER AS file_order,
       bool_or(j.file_name IS NULL) OVER (PARTITION BY o.batch_dir) AS batch_blocked
FROM observation_files o
LEFT JOIN landing_files j ON j.batch_dir = o.batch_dir AND j.file_name = o.json_name
