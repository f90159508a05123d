-- uses: observation_files, loaded_files
WITH loaded AS (
    SELECT *, batch_dir = min(batch_dir) OVER (PARTITION BY site_id)
              AND site_id NOT IN (SELECT site_id FROM sites) AS creates
    FROM loaded_files
    WHERE load_mode = 'upsert'
)
SELECT batch_dir, count(json_name) AS files_found, count(load_mode) AS files_loaded,
       coalesce(sum(data_rows), 0)::BIGINT AS rows_written, count(DISTINCT site_id) AS sites_saved,
       count(DISTINCT site_id) FILTER (creates) AS sites_created, count(json_name) = count(load_mode) AS complete
FROM landing_files
LEFT JOIN observation_files USING (batch_dir, file_name)
LEFT JOIN loaded USING (batch_dir, file_name)
GROUP BY batch_dir
