-- uses: paired_files, allowed_pairs, sample_keys
WITH failing AS (
    SELECT 'type_method' AS kind, type_id AS first_id, method_id AS second_id,
           type_id IN (SELECT type_id FROM obs_types) AS first_known,
           method_id IN (SELECT method_id FROM obs_methods) AS second_known, site_id, batch_dir
    FROM paired_files ANTI JOIN allowed_pairs USING (type_id, method_id) WHERE sidecar_code = 'ok'
    UNION ALL
    SELECT 'sample_system', sample_id, system_id,
           sample_id IN (SELECT sample_id FROM obs_samples),
           system_id IN (SELECT system_id FROM sample_systems), site_id, batch_dir
    FROM paired_files ANTI JOIN sample_keys USING (sample_id, system_id) WHERE sidecar_code = 'ok'
)
SELECT kind, first_id, second_id, first_known, second_known,
       count(*) AS file_count, count(DISTINCT site_id) AS site_count, min(batch_dir) AS first_batch
FROM failing
GROUP BY ALL
