SELECT * FROM observations
ANTI JOIN (
    SELECT site_pk, type_pk FROM staged_observations JOIN sites USING (site_id) JOIN obs_types USING (type_id)
) USING (site_pk, type_pk)
