-- Notifications, first notices and redeliveries per day and load mode.
-- uses: decode_notifications
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, load_mode, count(*) AS notifications,
       count(*) FILTER (notice_no = 1) AS first_notices, count(*) FILTER (notice_no > 1) AS redeliveries
FROM (
    SELECT *, row_number() OVER (PARTITION BY object_path
                                 ORDER BY received_at, poll_id, message_no, record_no) AS notice_no
    FROM decode_notifications JOIN queue_polls USING (poll_id)
)
GROUP BY ALL
