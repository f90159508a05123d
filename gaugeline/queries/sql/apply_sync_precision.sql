-- uses: clean_staged
SELECT delivery_id, row_no, t AS obs_time, v AS obs_value, e AS obs_error,
       t <> s.obs_time AS time_changed, v <> s.obs_value OR e <> s.obs_error AS number_changed
FROM (
    SELECT *, date_trunc('second', obs_time) AS t,
           printf('%f', obs_value)::DOUBLE AS v, printf('%f', obs_error)::DOUBLE AS e
    FROM clean_staged
) s
