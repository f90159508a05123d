-- Every well-formed record, headers included, with its fields typed and judged one by one.
-- uses: scan_csv_records
WITH parts AS (
    SELECT *,
           regexp_extract(time_raw, '^(\d{4}-\d\d-\d\d)T(\d\d?):(\d\d):(\d\d)(?:[.,](\d+))?(?:Z|([+-])(\d\d):(\d\d))$',
                          ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t,
           [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE))
                 THEN try_cast(x AS DOUBLE) END FOR x IN [value_raw, error_raw]] AS numbers
    FROM scan_csv_records
    WHERE well_formed
), zoned AS (
    SELECT *,
           [('0' || x)::INTEGER FOR x IN [t.h, t.m, t.s, t.zone_h, t.zone_m]] AS n,
           CASE WHEN try_cast(t.day AS DATE) IS NOT NULL
                 AND greatest(n[1], n[4]) < 24 AND greatest(n[2], n[3], n[5]) < 60
                THEN (n[4] * 60 + n[5]) * if(t.sign = '-', -1, 1) END AS offset_minutes,
           (try_cast(t.day AS DATE) - DATE '1970-01-01') * 86400 + n[1] * 3600 + (n[2] - offset_minutes) * 60 + n[3]
               AS utc_second
    FROM parts
)
SELECT batch_dir, file_name, row_no, time_raw, value_raw, error_raw, utc_second, offset_minutes,
       make_timestamptz(utc_second * 1000000 + round(rpad(t.fraction, 15, '0')::BIGINT / 1e9)::BIGINT) AS obs_time,
       numbers[1] AS obs_value, numbers[2] AS obs_error,
       CASE WHEN utc_second IS NULL THEN 'bad_time' END AS time_fault,
       CASE WHEN lower(value_raw) = 'nan' THEN 'nan_value' WHEN numbers[1] IS NULL THEN 'bad_value' END AS value_fault,
       CASE WHEN lower(error_raw) = 'nan' THEN 'nan_error' WHEN numbers[2] IS NULL THEN 'bad_error' END AS error_fault
FROM zoned
