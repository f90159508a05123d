-- uses: clean_staged
SELECT type_id, (received_at AT TIME ZONE 'UTC')::DATE AS received_day, count(*) AS row_count,
       count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (lag > 2592000) AS late_rows,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(obs_time)) / 1e6)::BIGINT AS lag FROM clean_staged)
GROUP BY ALL
