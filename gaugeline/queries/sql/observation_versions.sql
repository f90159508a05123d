-- Stored rows, which have no delivery, and the clean staged rows with known IDs.
-- uses: keyed_staged
SELECT DISTINCT * EXCLUDE (is_clean) FROM keyed_staged WHERE is_clean
UNION ALL BY NAME
SELECT * FROM observations
