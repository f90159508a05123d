WITH first_rows AS (
    SELECT * FROM staged_observations ANTI JOIN sites USING (site_id)
    WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY delivery_id, row_no) = 1
)
SELECT site_id, site_pk, false AS is_new FROM sites
UNION ALL
SELECT site_id, (SELECT coalesce(max(site_pk), 0) FROM sites) + row_number() OVER (ORDER BY delivery_id, row_no), true
FROM first_rows
