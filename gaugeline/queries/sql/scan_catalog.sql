SELECT type_pk, method_pk, type_id, method_id, unit_symbol, coalesce(is_listed, false) AS allowed,
       count(site_pk) AS stored_rows, count(DISTINCT site_pk) AS stored_sites, max(obs_time) AS last_time
FROM observations
FULL JOIN (SELECT DISTINCT *, true AS is_listed FROM type_methods) USING (type_pk, method_pk)
LEFT JOIN obs_types USING (type_pk)
LEFT JOIN obs_methods USING (method_pk)
GROUP BY ALL
