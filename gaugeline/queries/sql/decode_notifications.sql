WITH messages AS (
    SELECT poll_id, generate_subscripts(items, 1) AS message_no, unnest(items) AS message
    FROM (SELECT poll_id, json_extract(try_cast(response AS JSON), '$.Messages[*]') AS items FROM queue_polls)
), records AS (
    SELECT poll_id, message_no, message, generate_subscripts(items, 1) AS record_no, unnest(items) AS record
    FROM (
        SELECT *, json_extract(try_cast(message ->> '$.Body' AS JSON), '$.Records[*]') AS items
        FROM messages
        WHERE json_type(message, '$.Body') = 'VARCHAR'
    )
)
SELECT poll_id, message_no::INTEGER AS message_no, record_no::INTEGER AS record_no,
       record ->> '$.eventName' AS event_name,
       record ->> '$.s3.bucket.name' AS bucket_name,
       record ->> '$.s3.object.key' AS object_key,
       's3://' || bucket_name || '/' || object_key AS object_path,
       if(regexp_full_match(object_key, '(?s)df\..*\.tar\.gz'), 'sync', 'upsert') AS load_mode,
       message ->> '$.ReceiptHandle' AS receipt_handle
FROM records
WHERE starts_with(event_name, 'ObjectCreated:')
  AND json_type(record, '$.s3.bucket.name') = 'VARCHAR'
  AND json_type(record, '$.s3.object.key') = 'VARCHAR'
