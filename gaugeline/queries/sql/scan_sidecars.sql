-- DuckDB's JSON reader allows trailing commas, NaN and Infinity, so these are looked for outside strings.
WITH texts AS (
    SELECT batch_dir, file_name,
           CASE WHEN json_valid(file_text) AND regexp_matches(file_text, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(file_text, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                        '(?i),\s*[}\]]|nan|inf')
                THEN file_text END AS document
    FROM landing_files
    WHERE file_name LIKE '%.json' AND file_name NOT LIKE '%/%'
), top AS (
    SELECT batch_dir, file_name, lower(e.key) AS key, e.value, e.type
    FROM texts, json_each(document) e
    WHERE lower(e.key) IN ('type', 'coordinates', 'properties')
    QUALIFY e.id = max(e.id) OVER (PARTITION BY batch_dir, file_name, lower(e.key))
), members AS (
    SELECT * FROM top
    UNION ALL
    SELECT batch_dir, file_name, top.key || '.' || lower(e.key), e.value, e.type
    FROM top, json_each(top.value) e
    WHERE top.type IN ('OBJECT', 'ARRAY')
    QUALIFY e.id = max(e.id) OVER (PARTITION BY batch_dir, file_name, top.key, lower(e.key))
), gathered AS (
    SELECT batch_dir, file_name, map_from_entries(list((key, value ->> '$'))) AS m,
           count(*) FILTER (key LIKE 'coordinates.%') AS dimensions,
           bool_or(type <> 'NULL' AND CASE
               WHEN key = 'coordinates' THEN type <> 'ARRAY'
               WHEN key = 'properties' THEN type <> 'OBJECT'
               WHEN regexp_full_match(key, 'type|properties\.((site|type|method|sample|system)id|name)')
                   THEN type <> 'VARCHAR'
               WHEN regexp_full_match(key, 'coordinates\..*|properties\.(height|groundrelationship)')
                   THEN type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                        OR isfinite(try_cast(value ->> '$' AS DOUBLE)) IS NOT TRUE
           END) AS mistyped
    FROM members
    GROUP BY ALL
), judged AS (
    SELECT batch_dir, file_name, m,
           CASE WHEN document IS NULL OR mistyped THEN 'bad_json'
                WHEN m['type'] IS DISTINCT FROM 'Point' THEN 'not_point'
                WHEN dimensions <> 2 THEN 'bad_coordinates'
                ELSE 'ok' END AS code
    FROM texts LEFT JOIN gathered USING (batch_dir, file_name)
), valid AS (
    SELECT batch_dir, file_name,
           coalesce(m['properties.siteid'], '') AS site_id,
           coalesce(m['properties.typeid'], '') AS type_id,
           coalesce(m['properties.methodid'], '') AS method_id,
           coalesce(nullif(m['properties.sampleid'], ''), 'none') AS sample_id,
           coalesce(nullif(m['properties.systemid'], ''), 'none') AS system_id,
           coalesce(m['properties.name'], '') AS site_name,
           coalesce(try_cast(m['coordinates.0'] AS DOUBLE), 0) AS longitude,
           coalesce(try_cast(m['coordinates.1'] AS DOUBLE), 0) AS latitude,
           coalesce(try_cast(m['properties.height'] AS DOUBLE), 0) AS height,
           coalesce(try_cast(m['properties.groundrelationship'] AS DOUBLE), 0) AS ground_relationship
    FROM judged
    WHERE code = 'ok'
)
SELECT * EXCLUDE (m) FROM judged LEFT JOIN valid USING (batch_dir, file_name)
