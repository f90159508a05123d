-- uses: clean_staged
SELECT site_id, type_id, method_id, sample_id, system_id, obs_time, obs_value, obs_error, delivery_id, row_no,
       count(*) OVER same_key AS versions
FROM clean_staged
WINDOW same_key AS (PARTITION BY site_id, type_id, method_id, sample_id, system_id, obs_time)
QUALIFY row_number() OVER (same_key ORDER BY delivery_id DESC, row_no DESC) = 1
