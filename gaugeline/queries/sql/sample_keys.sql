-- The key that loads use for each sample and system ID.
SELECT sample_id, system_id, min(sample_pk) AS sample_pk
FROM obs_samples JOIN sample_systems USING (system_pk)
GROUP BY ALL
