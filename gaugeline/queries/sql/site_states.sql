-- Each site's stored row, which has no file, and what every valid sidecar says about it.
-- uses: scan_sidecars
SELECT site_id, batch_dir, file_name, site_name, longitude, latitude, height, ground_relationship, 4326 AS srid
FROM scan_sidecars
WHERE code = 'ok'
UNION ALL
SELECT site_id, NULL, NULL, site_name, site_point.longitude, site_point.latitude, height, ground_relationship,
       site_point.srid
FROM sites
