-- uses: decode_notifications
SELECT bucket_name, object_key,
       CASE WHEN uploaded_at IS NULL THEN 'no_archive'
            WHEN count(poll_id) = 0 THEN 'unannounced'
            WHEN count(*) FILTER (message_no = 1 AND record_no = 1) = 0 THEN 'overlooked'
            ELSE 'announced' END AS status,
       count(poll_id) AS notifications, min(received_at) AS first_received_at, uploaded_at
FROM decode_notifications
JOIN queue_polls USING (poll_id)
FULL JOIN spool_archives USING (bucket_name, object_key)
GROUP BY bucket_name, object_key, uploaded_at
