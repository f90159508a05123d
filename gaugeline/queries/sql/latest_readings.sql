-- The newest clean reading of each staged series.
-- uses: clean_staged
SELECT site_id, type_id, method_id, sample_id, system_id, obs_time, obs_value, obs_error, delivery_id
FROM clean_staged
QUALIFY row_number() OVER (PARTITION BY site_id, type_id, method_id, sample_id, system_id
                           ORDER BY obs_time DESC, delivery_id DESC, row_no DESC) = 1
