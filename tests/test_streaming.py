"""Tests for streaming jobs. Each test runs one batch, then restarts the job from its checkpoint for the next."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugeline.plans.archives import load_spool
from gaugeline.sources.spool import stream_spool
from gaugeline.sources.tables import stream_with_schema
from gaugeline.streaming.archives import ArchiveIngest, QueueWorker
from gaugeline.streaming.monitors import LandingValidator, NotificationCounter
from gaugeline.streaming.outputs import BatchOutputs
from tests.support.costs import count_rows_read
from tests.support.deliveries import (
    build_csv,
    build_daily_lines,
    day,
    build_s3_event,
    build_malicious_archives,
    build_file_pair,
    build_queue_response,
    build_sidecar,
    build_tar_archive,
)
from tests.support.tables import (
    create_arrow_table,
    assert_rows,
    create_dataframe,
    rows_of,
)


def crash_before_commit(job, stream_df):
    """Simulate a crash after the job writes a full batch but before it is committed to the checkpoint."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(stream_df)


def append_file_and_read_stream(spark, folder, table_name, rows):
    """Append a Parquet file to the table folder and return a streaming DataFrame over it."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, table_name),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return stream_with_schema(spark, str(folder), table_name)


def test_running_job_ingests_archives_as_they_arrive(spark, new_store, tmp_path):
    spool = tmp_path / "sp ool"
    (spool / "in").mkdir(parents=True)
    job = ArchiveIngest(new_store, str(tmp_path / "progress"))
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run, stream_spool(spark, str(spool)), timedelta(seconds=1), stop_event
        )
        try:
            for loaded_count, (key, days) in enumerate(
                {"in/df.1 é.tar.gz": [1, 2], "df.2.tar.gz": [3]}.items()
            ):
                (tmp_path / "upload").write_bytes(
                    build_tar_archive(build_file_pair("./a", build_daily_lines(days)))
                )
                os.rename(tmp_path / "upload", spool / key)
                deadline = time.monotonic() + 180
                while (
                    job.outcomes().count() == loaded_count
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.5)
                assert_rows(
                    new_store.snapshot().observations.select("obs_time"),
                    [(day(n),) for n in days],
                )
        finally:
            stop_event.set()
            future.result()
    modes_df = job.outcomes().select("object_key", "load_mode")
    assert_rows(modes_df, [("in/df.1 é.tar.gz", "upsert"), ("df.2.tar.gz", "sync")])


def test_redelivered_file_replaces_previous_validation_results(
    spark, new_store, tmp_path
):
    job = LandingValidator(new_store, str(tmp_path / "progress"))
    table_path = tmp_path / "packed.parquet"
    batches = [
        (
            [("a.json", 1, build_sidecar()), ("a.csv", 1, build_csv("x,1,1"))],
            [("bad_time", 1)],
        ),
        (
            [
                ("a.csv", 3, build_csv(*build_daily_lines([1]))),
                ("a.csv", 2, build_csv(*build_daily_lines([1], "x"))),
            ],
            [("ok", None)],
        ),
        ([("a.csv", 4, "")], []),
    ]
    for files, expected_results in batches:
        job.drain(
            append_file_and_read_stream(
                spark,
                table_path,
                "landing_files",
                [("b", name, day(n), text) for name, n, text in files],
            )
        )
        assert_rows(
            job.report(), [("b", "a.csv", *result) for result in expected_results]
        )


def test_spool_stream_reports_hidden_empty_and_malicious_archives(
    spark, new_store, tmp_path
):
    spool = tmp_path / "spool"
    checkpoint_dir = str(tmp_path / "progress")
    spool.mkdir()
    contents = {
        "1.tar.gz": build_tar_archive(build_file_pair("a", build_daily_lines([1]))),
        "_2.tar.gz": build_tar_archive(build_file_pair("a", build_daily_lines([2]))),
        "3.tar.gz": b"",
    }
    for key, content in (contents | build_malicious_archives()).items():
        (spool / key).write_bytes(content)
    crash_before_commit(
        ArchiveIngest(new_store, checkpoint_dir), stream_spool(spark, str(spool))
    )
    job = ArchiveIngest(new_store, checkpoint_dir)
    job.drain(stream_spool(spark, str(spool)))
    assert (job.outcomes().count(), new_store.snapshot().observations.count()) == (5, 2)
    assert_rows(job.outcomes(), rows_of(load_spool(new_store, str(spool))))


def test_archives_are_read_from_event_bucket_and_deleted_before_ack(
    spark, new_store, tmp_path
):
    invalid_archive = build_tar_archive(
        build_file_pair("a", build_daily_lines([1], 1))
        | build_file_pair("b", build_daily_lines([1], "one"))
    )
    for bucket, content in {
        "north": invalid_archive,
        "south": build_tar_archive(build_file_pair("a", build_daily_lines([1], 2))),
    }.items():
        (tmp_path / "the buckets" / bucket).mkdir(parents=True)
        (tmp_path / "the buckets" / bucket / "1.tar.gz").write_bytes(content)
    event_buckets = enumerate(
        ["north", "south", "south", "west", "../the buckets/north"]
    )
    rows = [
        (n, day(1), build_queue_response([build_s3_event("1.tar.gz", bucket=bucket)]))
        for n, bucket in event_buckets
    ]
    polls_df = append_file_and_read_stream(
        spark, tmp_path / "polls", "queue_polls", rows
    )
    removed_from_buckets = []

    def remove_and_fail_once(archives_df):
        for bucket, key in rows_of(archives_df):
            (tmp_path / "the buckets" / bucket / key).unlink(missing_ok=True)
            removed_from_buckets.append(bucket)
        assert len(removed_from_buckets) > 1, "power cut"

    job = QueueWorker(
        new_store,
        f"{tmp_path}/the buckets/{{bucket}}",
        str(tmp_path / "progress"),
        remove_and_fail_once,
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(polls_df)
    assert job.acknowledgements().isEmpty()
    job.drain(polls_df)
    assert removed_from_buckets == ["south", "south"]
    assert_rows(job.acknowledgements(), [(1, "receipt")])
    assert_rows(
        job.outcomes().select("poll_id", "outcome"),
        enumerate(["failed", "loaded"] + ["missing"] * 3),
    )
    error_df = job.outcomes().filter("poll_id = 0").select("failed_file", "message")
    assert_rows(
        error_df, [("b.csv", 'a value is not a finite decimal number: row 1: "one"')]
    )
    assert_rows(new_store.snapshot().observations.select("obs_value"), [(2,)])


@pytest.mark.parametrize(
    "kind",
    [LandingValidator, NotificationCounter, QueueWorker],
    ids=lambda kind: kind.__name__,
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, new_store, tmp_path, kind):
    (tmp_path / "spool").mkdir()
    for n in range(102):
        (tmp_path / "spool" / f"{n}.tar.gz").write_bytes(build_tar_archive({}))
    job_args = {
        LandingValidator: [new_store],
        NotificationCounter: [spark],
        QueueWorker: [new_store, f"{tmp_path}/spool"],
    }
    job = kind(*job_args[kind], str(tmp_path / "progress"))
    rows_read = []
    for file_ids in ([0], range(1, 101), [101]):
        if kind is LandingValidator:
            table_name = "landing_files"
            rows = [("b", f"{n}.csv", day(1), build_csv()) for n in file_ids]
        else:
            table_name = "queue_polls"
            rows = [
                (
                    n,
                    day(1),
                    build_queue_response(
                        [build_s3_event(f"{n}.tar.gz", bucket="spool")]
                    ),
                )
                for n in file_ids
            ]
        rows_read.append(
            count_rows_read(
                spark,
                partial(
                    job.drain,
                    append_file_and_read_stream(
                        spark, tmp_path / "feed", table_name, rows
                    ),
                ),
            )
        )
    assert 0 < rows_read[2] <= rows_read[0] + 10 < rows_read[1]


def test_batch_outputs_are_idempotent_on_replay(spark, tmp_path):
    outputs = BatchOutputs(spark, str(tmp_path / "outputs"), "text string")
    assert outputs.read().isEmpty()
    for batch_id, text in [(0, "first"), (1, "second"), (1, "again")]:
        outputs.add(batch_id, create_dataframe(spark, [(text,)], "text string"))
    assert_rows(outputs.read(), [("first", 0), ("second", 1)])
