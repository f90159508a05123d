-- uses: observation_versions
SELECT delivery_id, row_no, site_pk, type_pk, method_pk, sample_pk, obs_time, obs_value, obs_error,
       if(row_number() OVER history = 1, 'insert', 'update') AS change,
       lag(obs_value) OVER history AS old_value, lag(obs_error) OVER history AS old_error
FROM observation_versions
WINDOW history AS (PARTITION BY site_pk, type_pk, method_pk, sample_pk, obs_time
                   ORDER BY delivery_id NULLS FIRST, row_no)
QUALIFY delivery_id IS NOT NULL AND (old_value IS DISTINCT FROM obs_value OR old_error IS DISTINCT FROM obs_error)
