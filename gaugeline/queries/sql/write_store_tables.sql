-- uses: scan_store
SELECT type_id, site_id, year(obs_time AT TIME ZONE 'UTC')::INTEGER AS obs_year, count(*) AS row_count,
       min(obs_time) AS first_time, max(obs_time) AS last_time,
       min(obs_value) FILTER (isfinite(obs_value)) AS min_value,
       max(obs_value) FILTER (isfinite(obs_value)) AS max_value
FROM scan_store
GROUP BY ALL
