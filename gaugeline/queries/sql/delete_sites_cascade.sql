WITH closed AS (
    SELECT site_pk FROM sites
    EXCEPT
    SELECT site_pk FROM observations WHERE obs_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), all_rows AS (
    SELECT 'sites' AS table_name, site_pk FROM sites
    UNION ALL SELECT 'observations', site_pk FROM observations
    UNION ALL SELECT 'visual_observations', site_pk FROM visual_observations
)
SELECT table_name, site_pk, count(*) AS row_count FROM all_rows ANTI JOIN closed USING (site_pk) GROUP BY ALL
