-- uses: upserted_file_rows, scan_store
SELECT site_id, type_id, method_id, sample_pk,
       count(*) FILTER (s.obs_value IS NULL) AS inserted_rows,
       count(*) FILTER (s.obs_value <> n.obs_value OR s.obs_error <> n.obs_error) AS updated_rows,
       count(*) FILTER (s.obs_value = n.obs_value AND s.obs_error = n.obs_error) AS unchanged_rows,
       count(*) FILTER (n.obs_value IS NULL) AS untouched_rows
FROM upserted_file_rows n FULL JOIN scan_store s USING (site_id, type_id, method_id, sample_pk, obs_time)
GROUP BY ALL
HAVING count(n.obs_value) > 0
