-- uses: site_states
SELECT site_id, site_name, longitude, latitude, height, ground_relationship, srid,
       CASE WHEN file_name IS NULL THEN 'untouched'
            WHEN first_value(file_name) OVER history IS NOT NULL THEN 'inserted'
            WHEN first_value(state) OVER history IS DISTINCT FROM state THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT *, (site_name, longitude, latitude, height, ground_relationship) AS state FROM site_states)
WINDOW history AS (PARTITION BY site_id ORDER BY batch_dir NULLS FIRST, file_name)
QUALIFY lead(site_id) OVER history IS NULL
