-- uses: upsert_observations
SELECT site_pk, type_pk, method_pk, sample_pk, date_trunc('month', obs_time AT TIME ZONE 'UTC')::DATE AS obs_month,
       count(*) AS row_count, min(obs_value) AS min_value,
       list(obs_value ORDER BY obs_value)[(count(*) + 1) // 2] AS median_value, max(obs_value) AS max_value
FROM upsert_observations
WHERE isfinite(obs_value)
GROUP BY ALL
