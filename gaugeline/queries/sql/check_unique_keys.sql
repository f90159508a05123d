-- uses: keyed_staged
SELECT site_pk, type_pk, method_pk, sample_pk, obs_time, count(*) AS staged_rows,
       count(DISTINCT delivery_id) AS deliveries, count(o.obs_value) > 0 AS is_stored
FROM keyed_staged LEFT JOIN observations o USING (site_pk, type_pk, method_pk, sample_pk, obs_time)
WHERE obs_time IS NOT NULL
GROUP BY ALL
HAVING staged_rows > 1 OR is_stored
