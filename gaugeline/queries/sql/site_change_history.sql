-- uses: site_states
WITH changed AS (
    SELECT *
    FROM (SELECT *, (site_name, longitude, latitude, height, ground_relationship) AS state FROM site_states)
    QUALIFY lag(state) OVER (PARTITION BY site_id ORDER BY batch_dir NULLS FIRST, file_name) IS DISTINCT FROM state
)
SELECT site_id, (row_number() OVER history)::INTEGER AS version_no, batch_dir, file_name,
       site_name, longitude, latitude, height, ground_relationship, lead(site_id) OVER history IS NULL AS is_current
FROM changed
WINDOW history AS (PARTITION BY site_id ORDER BY batch_dir NULLS FIRST, file_name)
