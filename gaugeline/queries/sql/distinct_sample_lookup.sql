-- uses: sample_keys
SELECT sample_id, system_id, k.sample_pk, count(DISTINCT s.sample_pk) AS candidates, count(o.sample_pk) AS stored_rows,
       count(*) FILTER (o.sample_pk <> k.sample_pk) AS stranded_rows
FROM obs_samples s
JOIN sample_systems USING (system_pk)
JOIN sample_keys k USING (sample_id, system_id)
LEFT JOIN observations o ON o.sample_pk = s.sample_pk
GROUP BY ALL
