-- uses: observation_files
SELECT f.batch_dir, f.file_name, strlen(f.file_text) AS size_bytes,
       CASE WHEN f.file_name LIKE '%/%' THEN 'nested'
            WHEN f.file_name LIKE '%.csv' AND f.file_text = '' THEN 'empty_csv'
            WHEN f.file_name LIKE '%.csv' THEN 'observation'
            WHEN o.file_name IS NOT NULL THEN 'sidecar'
            WHEN f.file_name LIKE '%.json' THEN 'orphan_json'
            ELSE 'other' END AS role
FROM landing_files f
LEFT JOIN observation_files o ON o.batch_dir = f.batch_dir AND o.json_name = f.file_name
