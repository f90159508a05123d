-- uses: keyed_staged
WITH steps AS (
    SELECT site_pk, type_pk, method_pk, sample_pk,
           lag(obs_time) OVER (PARTITION BY site_pk, type_pk, method_pk, sample_pk ORDER BY obs_time) AS gap_start,
           obs_time AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM observations
    QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT site_pk, type_pk, method_pk, sample_pk, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual_step_micros
    FROM steps
    GROUP BY ALL
), gaps AS (
    SELECT * EXCLUDE (step)
    FROM steps JOIN usual USING (site_pk, type_pk, method_pk, sample_pk)
    WHERE step > 3 * usual_step_micros
)
SELECT g.*, count(DISTINCT s.obs_time) AS staged_times
FROM gaps g
LEFT JOIN (SELECT * FROM keyed_staged WHERE is_clean) s
    ON s.site_pk = g.site_pk AND s.type_pk = g.type_pk AND s.method_pk = g.method_pk AND s.sample_pk = g.sample_pk
   AND s.obs_time > gap_start AND s.obs_time < gap_end
GROUP BY ALL
