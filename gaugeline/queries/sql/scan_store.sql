SELECT site_id, type_id, method_id, sample_pk, sample_id, system_id, obs_time, obs_value, obs_error, unit_symbol
FROM observations
JOIN sites USING (site_pk)
JOIN obs_types USING (type_pk)
JOIN obs_methods USING (method_pk)
LEFT JOIN obs_samples USING (sample_pk)
LEFT JOIN sample_systems USING (system_pk)
