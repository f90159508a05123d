-- uses: first_faults, count_duplicate_timestamps
WITH in_modes AS (
    SELECT batch_dir, file_name, 'upsert' AS load_mode, code FROM first_faults
    UNION ALL
    SELECT batch_dir, file_name, 'sync',
           CASE WHEN code <> 'ok' THEN code
                WHEN timed_rows = 0 THEN 'empty_sync'
                WHEN sync_collisions > 0 THEN 'duplicate_key'
                ELSE 'ok' END
    FROM first_faults JOIN count_duplicate_timestamps USING (batch_dir, file_name)
)
SELECT *,
       CASE WHEN bool_or(code = 'missing_sidecar') OVER (PARTITION BY batch_dir, load_mode) THEN 'blocked'
            WHEN bool_or(code <> 'ok') OVER earlier THEN 'skipped'
            WHEN code <> 'ok' THEN 'failed'
            ELSE 'loaded' END AS status
FROM in_modes
WINDOW earlier AS (PARTITION BY batch_dir, load_mode ORDER BY file_name
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
