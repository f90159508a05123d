-- uses: scan_sidecars
WITH measured AS (
    SELECT batch_dir, file_name, site_id, longitude, latitude,
           [CASE WHEN greatest(abs(p[1]), abs(lon)) <= 180 AND greatest(abs(p[2]), abs(lat)) <= 90
                 THEN 2 * 6371000 * asin(sqrt(
                     sin(radians(p[2] - lat) / 2) ^ 2
                     + cos(radians(lat)) * cos(radians(p[2])) * sin(radians(p[1] - lon) / 2) ^ 2))
            END FOR p IN [[longitude, latitude], [latitude, longitude]]] AS metres
    FROM scan_sidecars
    LEFT JOIN (SELECT site_id, site_point.longitude AS lon, site_point.latitude AS lat FROM sites) USING (site_id)
    WHERE code = 'ok'
)
SELECT * EXCLUDE (metres), metres[1]::BIGINT AS moved_metres,
       CASE WHEN metres[2] <= 1000 THEN 'swapped'
            WHEN abs(longitude) > 180 OR abs(latitude) > 90 THEN 'out_of_range'
            WHEN metres[1] > 1000 THEN 'moved' END AS finding
FROM measured
WHERE finding IS NOT NULL AND (metres[1] <= 1000) IS NOT TRUE
