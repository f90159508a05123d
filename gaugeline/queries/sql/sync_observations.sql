-- uses: keyed_staged, apply_sync_precision
WITH sound AS (
    SELECT DISTINCT delivery_id, row_no, site_pk, type_pk, method_pk, sample_pk, p.obs_time, p.obs_value, p.obs_error
    FROM keyed_staged
    JOIN type_methods USING (type_pk, method_pk)
    JOIN apply_sync_precision p USING (delivery_id, row_no)
), rejected AS (
    SELECT delivery_id FROM staged_observations ANTI JOIN sound USING (delivery_id, row_no)
    UNION
    SELECT delivery_id FROM sound
    GROUP BY delivery_id, site_pk, type_pk, method_pk, sample_pk, obs_time HAVING count(*) > 1
), winning AS (
    SELECT site_pk, type_pk, method_pk, sample_pk, obs_time, obs_value, obs_error
    FROM sound ANTI JOIN rejected USING (delivery_id)
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY site_pk, type_pk)
)
SELECT * FROM observations ANTI JOIN winning USING (site_pk, type_pk)
UNION ALL
SELECT * FROM winning
