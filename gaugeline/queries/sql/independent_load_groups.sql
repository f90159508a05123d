-- uses: paired_files
WITH RECURSIVE folder_sites AS (
    SELECT DISTINCT batch_dir, site_id FROM paired_files WHERE sidecar_code = 'ok'
), links AS (
    SELECT DISTINCT a.batch_dir AS here, b.batch_dir AS there FROM folder_sites a JOIN folder_sites b USING (site_id)
), reached(origin, batch_dir) AS (
    SELECT DISTINCT batch_dir, batch_dir FROM landing_files
    UNION
    SELECT origin, there FROM reached JOIN links ON here = batch_dir WHERE origin < there
)
SELECT batch_dir, min(origin) AS group_dir,
       count(*) OVER (PARTITION BY min(origin)) AS group_size,
       row_number() OVER (PARTITION BY min(origin) ORDER BY batch_dir) AS load_position
FROM reached
GROUP BY batch_dir
