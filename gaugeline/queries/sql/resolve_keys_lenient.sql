-- uses: keyed_staged
SELECT DISTINCT * EXCLUDE (is_clean) FROM keyed_staged
