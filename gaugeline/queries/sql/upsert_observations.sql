-- uses: observation_versions
SELECT site_pk, type_pk, method_pk, sample_pk, obs_time, obs_value, obs_error
FROM observation_versions
QUALIFY row_number() OVER (PARTITION BY site_pk, type_pk, method_pk, sample_pk, obs_time
                           ORDER BY delivery_id DESC NULLS LAST, row_no DESC) = 1
