"""Parse responses from the archive notification queue.

A response is JSON with a `Messages` array. Each message's `Body` is a JSON string with a `Records` array, and each
record is one bucket event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import strict_json
from gaugeline.operators.frames import with_pushdown_barrier
from gaugeline.sources.spool import get_load_mode

POLL_ORDER = ["received_at", "poll_id"]

# Event name prefix of object creation events.
CREATED_PREFIX = "ObjectCreated:"


def _with_messages(polls: DataFrame) -> DataFrame:
    return (
        polls.withColumn("document", strict_json.parse_object("response"))
        .withColumn("messages", strict_json.get_member("document", "Messages"))
        .withColumn("messages", strict_json.as_array("messages"))
    )


def _with_records(messages: DataFrame) -> DataFrame:
    """Extract `receipt_handle`, `body` and `records` from the `message` column."""
    json_keys = {"receipt_handle": "ReceiptHandle", "body": "Body"}
    return (
        messages.withColumn("message", strict_json.as_object("message"))
        .withColumns(
            {
                name: strict_json.get_member("message", key)
                for name, key in json_keys.items()
            }
        )
        .withColumns({name: strict_json.as_string(name) for name in json_keys})
        .withColumn("body", strict_json.parse_object("body"))
        .withColumn("records", strict_json.get_member("body", "Records"))
        .withColumn("records", strict_json.as_array("records"))
    )


def _with_event(records: DataFrame) -> DataFrame:
    """Extract `event_name`, `bucket_name`, `object_key` and `is_creation` from the `record` column."""
    json_paths = {
        "event_name": ["eventName"],
        "bucket_name": ["s3", "bucket", "name"],
        "object_key": ["s3", "object", "key"],
    }
    return (
        records.withColumn("record", strict_json.as_object("record"))
        .withColumns(
            {
                name: strict_json.get_member("record", *path)
                for name, path in json_paths.items()
            }
        )
        .withColumns({name: strict_json.as_string(name) for name in json_paths})
        .withColumn(
            "is_creation", F.expr(f"startswith(event_name, '{CREATED_PREFIX}') IS TRUE")
        )
    )


def notifications(polls: DataFrame) -> DataFrame:
    """Return one row per object creation record that has a bucket and key, across all messages.

    Object keys are not URL-decoded. Supports both streaming and batch DataFrames.
    """
    messages = _with_messages(polls).selectExpr(
        *POLL_ORDER, "posexplode_outer(messages) AS (message_index, message)"
    )
    records = _with_records(messages).selectExpr(
        *POLL_ORDER,
        "message_index",
        "receipt_handle",
        "posexplode_outer(records) AS (record_index, record)",
    )
    events = (
        _with_event(records)
        .withColumn("load_mode", get_load_mode("object_key"))
        .selectExpr(
            *POLL_ORDER,
            "message_index + 1 AS message_no",
            "record_index + 1 AS record_no",
            "event_name",
            "bucket_name",
            "object_key",
            "concat('s3://', bucket_name, '/', object_key) AS object_path",
            "load_mode",
            "receipt_handle",
            "is_creation",
        )
    )
    return (
        with_pushdown_barrier(events)
        .filter("is_creation AND object_path IS NOT NULL")
        .drop("is_creation")
    )


def worker_requests(polls: DataFrame) -> DataFrame:
    """Return one worker request per poll, using only the first record of the first message.

    `outcome` is `empty`, `malformed` or `ignored` if there is nothing to load. Otherwise it is null, and
    `bucket_name` and `object_key` identify the object to load, if the record provides them.
    """
    messages = _with_messages(polls).withColumn("message", F.expr("get(messages, 0)"))
    records = _with_records(messages).withColumn("record", F.expr("get(records, 0)"))
    requests = _with_event(records).selectExpr(
        *POLL_ORDER,
        """CASE WHEN response IS NULL OR response = '' THEN 'empty'
                WHEN body IS NULL THEN 'malformed'
                WHEN NOT is_creation THEN 'ignored' END AS outcome""",
        "IF(is_creation, bucket_name, NULL) AS bucket_name",
        "IF(is_creation, object_key, NULL) AS object_key",
        "receipt_handle",
    )
    return with_pushdown_barrier(requests)
