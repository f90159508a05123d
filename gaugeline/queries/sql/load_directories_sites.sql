-- New sites take the keys after the highest one in use, in the order of their IDs.
-- uses: site_states, select_loadable_files, observation_files
WITH saving AS (
    SELECT batch_dir, file_name AS csv_name, json_name AS file_name
    FROM select_loadable_files JOIN observation_files USING (batch_dir, file_name)
    WHERE load_mode = 'sync' AND (status = 'loaded' OR status = 'failed' AND code IN ('empty_sync', 'duplicate_key'))
), latest AS (
    SELECT s.*
    FROM site_states s LEFT JOIN saving USING (batch_dir, file_name)
    WHERE s.file_name IS NULL OR csv_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY s.batch_dir DESC NULLS LAST, csv_name DESC) = 1
)
SELECT site_id,
       coalesce(site_pk, greatest((SELECT max(site_pk) FROM sites), (SELECT max(site_pk) FROM observations), 0)
                         + row_number() OVER (PARTITION BY site_pk ORDER BY site_id)) AS site_pk,
       l.site_name, longitude, latitude, l.height, l.ground_relationship, srid
FROM latest l LEFT JOIN sites USING (site_id)
