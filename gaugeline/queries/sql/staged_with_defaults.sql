-- All staged rows, with 'none' for a sample or system that is not named.
SELECT * REPLACE (coalesce(nullif(sample_id, ''), 'none') AS sample_id,
                  coalesce(nullif(system_id, ''), 'none') AS system_id),
       coalesce(site_id || type_id || method_id IS NOT NULL AND obs_time IS NOT NULL
                AND isfinite(obs_value) AND isfinite(obs_error), false) AS is_clean
FROM staged_observations
