WITH counted AS (
    SELECT struct_pack(
               total_rows := count(*),
               null_rows := count(*) - count(COLUMNS(*)),
               empty_rows := count(nullif(COLUMNS(*)::VARCHAR = '', false)),
               non_finite_rows := count(nullif(
                   typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan', 'inf', '-inf'), false))
           ) AS "\0"
    FROM staged_observations
)
SELECT column_name, unnest(counts) FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE counts)
