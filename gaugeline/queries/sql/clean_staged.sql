-- The distinct staged rows that the store could hold.
-- uses: staged_with_defaults
SELECT DISTINCT * FROM staged_with_defaults WHERE is_clean
