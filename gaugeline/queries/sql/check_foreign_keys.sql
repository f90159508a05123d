SELECT * FROM (
    SELECT 'observations', 'site_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT site_pk AS k, site_pk IN (SELECT site_pk FROM sites) AS found FROM observations)
    UNION ALL
    SELECT 'observations', 'type_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT type_pk AS k, type_pk IN (SELECT type_pk FROM obs_types) AS found FROM observations)
    UNION ALL
    SELECT 'observations', 'method_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT method_pk AS k, method_pk IN (SELECT method_pk FROM obs_methods) AS found FROM observations)
    UNION ALL
    SELECT 'observations', 'sample_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT sample_pk AS k, sample_pk IN (SELECT sample_pk FROM obs_samples) AS found FROM observations)
    UNION ALL
    SELECT 'visual_observations', 'site_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT site_pk AS k, site_pk IN (SELECT site_pk FROM sites) AS found FROM visual_observations)
    UNION ALL
    SELECT 'type_methods', 'type_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT type_pk AS k, type_pk IN (SELECT type_pk FROM obs_types) AS found FROM type_methods)
    UNION ALL
    SELECT 'type_methods', 'method_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT method_pk AS k, method_pk IN (SELECT method_pk FROM obs_methods) AS found FROM type_methods)
    UNION ALL
    SELECT 'obs_samples', 'system_pk',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT system_pk AS k, system_pk IN (SELECT system_pk FROM sample_systems) AS found FROM obs_samples)
    UNION ALL
    SELECT 'staged_observations', 'site_id',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT site_id AS k, site_id IN (SELECT site_id FROM sites) AS found FROM staged_observations)
    UNION ALL
    SELECT 'staged_observations', 'type_id',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT type_id AS k, type_id IN (SELECT type_id FROM obs_types) AS found FROM staged_observations)
    UNION ALL
    SELECT 'staged_observations', 'method_id',
           count(k), count(k) FILTER (NOT found), count(DISTINCT k) FILTER (NOT found)
    FROM (SELECT method_id AS k, method_id IN (SELECT method_id FROM obs_methods) AS found FROM staged_observations)
) AS links(child_table, child_column, checked_rows, orphan_rows, orphan_values)
