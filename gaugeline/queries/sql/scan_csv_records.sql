-- uses: observation_files
WITH split AS (
    SELECT batch_dir, file_name,
           [regexp_replace(x, '\r$', '') FOR x IN string_split(file_text, chr(10)) IF x NOT IN ('', chr(13))] AS lines
    FROM observation_files
), matched AS (
    SELECT batch_dir, file_name, generate_subscripts(lines, 1) - 1 AS row_no,
           regexp_extract(unnest(lines), '^(([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"))$',
                          ['whole', 'a', 'b', 'c']) AS m
    FROM split
), unquoted AS (
    SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
               FOR x IN [m.a, m.b, m.c] IF m.whole <> ''] AS fields
    FROM matched
)
SELECT batch_dir, file_name, row_no::INTEGER AS row_no, m.whole <> '' AS well_formed,
       fields[1] AS time_raw, fields[2] AS value_raw, fields[3] AS error_raw
FROM unquoted
