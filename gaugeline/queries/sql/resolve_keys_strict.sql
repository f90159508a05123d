-- uses: staged_with_defaults, sample_keys, allowed_pairs
SELECT delivery_id, site_pk, if(allowed, type_pk, NULL) AS type_pk, method_pk, sample_pk,
       CASE WHEN site_pk IS NULL THEN 'unknown_site'
            WHEN sample_pk IS NULL THEN 'unknown_sample'
            WHEN method_pk IS NULL THEN 'unknown_method'
            WHEN allowed IS NULL THEN 'unknown_type_method'
            ELSE 'ok' END AS code
FROM (SELECT * FROM staged_with_defaults QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY row_no) = 1)
LEFT JOIN sites USING (site_id)
LEFT JOIN obs_types USING (type_id)
LEFT JOIN obs_methods USING (method_id)
LEFT JOIN allowed_pairs USING (type_id, method_id)
LEFT JOIN sample_keys USING (sample_id, system_id)
