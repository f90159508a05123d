-- uses: observation_files
SELECT o.batch_dir, o.file_name,
       first_value(o.batch_dir) OVER copies AS first_batch_dir,
       first_value(o.file_name) OVER copies AS first_file_name,
       (row_number() OVER copies)::INTEGER AS copy_no
FROM observation_files o
JOIN landing_files j ON j.batch_dir = o.batch_dir AND j.file_name = o.json_name
WINDOW copies AS (PARTITION BY o.file_text, j.file_text ORDER BY o.batch_dir, o.file_name)
QUALIFY copy_no > 1
