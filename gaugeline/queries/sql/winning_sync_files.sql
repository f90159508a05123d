-- The last file that a sync of the landing area loads for each site and type.
-- uses: loaded_files
SELECT *, count(*) OVER (PARTITION BY site_id, type_id) - 1 AS files_overridden
FROM loaded_files
WHERE load_mode = 'sync'
QUALIFY row_number() OVER (PARTITION BY site_id, type_id ORDER BY batch_dir DESC, file_name DESC) = 1
