SELECT site_pk, type_pk, method_pk, sample_pk, count(*) AS row_count, min(obs_time) AS first_time,
       max(obs_time) AS last_time,
       arg_max(obs_value, obs_time) AS last_value, arg_max(obs_error, obs_time) AS last_error,
       count(*) FILTER (epoch_us(obs_time) % 1000000 <> 0) AS fractional_rows,
       count(*) OVER (PARTITION BY site_pk, type_pk) AS scope_series
FROM observations
GROUP BY site_pk, type_pk, method_pk, sample_pk
