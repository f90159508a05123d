import gzip
import io
import os
import tarfile

import pytest

from gaugeline.plans.archives import load_spool
from gaugeline.plans.worker import plan_poll_batch
from gaugeline.queries import archives
from gaugeline.sources import spool
from gaugeline.sources.spool import get_load_mode, unpack_archives
from tests.support.deliveries import (
    BUCKET,
    build_daily_lines,
    day,
    build_s3_event,
    build_malicious_archives,
    build_file_pair,
    build_queue_response,
    build_tar_archive,
)
from tests.support.tables import assert_rows, create_dataframe


def run_unpack_archives(spark, contents):
    rows = [(key, BUCKET, day(1), data) for key, data in contents.items()]
    return unpack_archives(create_dataframe(spark, rows, "spool_archives"))


def test_preserves_member_names_and_keeps_last_duplicate(spark):
    members = [
        ("./", None),
        ("./a.csv", "old"),
        ("./.b", ""),
        ("_c/é.csv", b"x\xffy"),
        ("a.csv", "new\r\n"),
    ]
    assert_rows(
        run_unpack_archives(spark, {"k": build_tar_archive(members)}),
        [
            ("k", "a.csv", "ok", 5, "new\r\n"),
            ("k", ".b", "ok", 0, ""),
            ("k", "_c/é.csv", "ok", 3, "x�y"),
        ],
    )


def test_corrupt_archives_yield_no_members(spark):
    raw_tar = build_tar_archive({"a": "x" * 600, "b": "y" * 600}, "w")
    gzipped = gzip.compress(raw_tar)
    # These archives are intentionally corrupted.
    corrupt_archives = {
        "empty": b"",
        "uncompressed": raw_tar,
        "not a tar": gzip.compress(b"hello" * 200),
        "cut trailer": gzipped[:-3],
        "wrong checksum": gzipped[:-8] + bytes(4) + gzipped[-4:],
        "tar cut in data": gzip.compress(raw_tar[:2300]),
        "tar cut in header": gzip.compress(raw_tar[:1600]),
        "tar cut between members": gzip.compress(raw_tar[:1536]),
        "damaged header": gzip.compress(raw_tar[:1536] + b"?" * 512 + raw_tar[2048:]),
    }
    assert_rows(
        run_unpack_archives(spark, corrupt_archives),
        [(key, "", "unreadable", None, None) for key in corrupt_archives],
    )


def test_malicious_archives_do_not_abort_scan_or_load(spark, new_store, tmp_path):
    contents = build_malicious_archives() | {
        "good": build_tar_archive(build_file_pair("a", build_daily_lines([1])))
    }
    expected_statuses = [
        ("good", "ok"),
        ("endless names", "unreadable"),
        ("sparse", "unreadable"),
    ]
    assert_rows(
        run_unpack_archives(spark, contents).select("object_key", "status").distinct(),
        expected_statuses,
    )
    (tmp_path / "spool").mkdir()
    for key, content in contents.items():
        (tmp_path / "spool" / key).write_bytes(content)
    # The sparse member is not a data file, so the load never opens it.
    expected_codes = [("good", "ok"), ("endless names", "unreadable"), ("sparse", "ok")]
    assert_rows(
        load_spool(new_store, str(tmp_path / "spool")).select("object_key", "code"),
        expected_codes,
    )


@pytest.mark.parametrize(("waiting_bytes", "passes"), [(1 << 20, 1), (100_000, 2)])
def test_decompresses_archive_once_unless_members_exceed_buffer_limit(
    monkeypatch, waiting_bytes, passes
):
    members = [(f"{n % 4}.csv", os.urandom(40_000).hex()) for n in range(5)]
    content = build_tar_archive(members)
    chunks_read = []

    class RecordingBytesIO(io.BytesIO):
        def read(self, size=-1):
            chunks_read.append(super().read(size))
            return chunks_read[-1]

    monkeypatch.setattr(spool, "WAITING_BYTES", waiting_bytes)
    monkeypatch.setattr(io, "BytesIO", RecordingBytesIO)
    assert sorted(
        (row[1], row[4]) for row in spool._extract_members(True, [("k", content)])
    ) == sorted(dict(members).items())
    assert len(b"".join(chunks_read)) == passes * len(content)


def test_skips_symlinks_and_directories(spark):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        link = tarfile.TarInfo("a.csv")
        link.type, link.linkname = tarfile.SYMTYPE, "elsewhere"
        archive.addfile(link)
    contents = {
        "link": buffer.getvalue(),
        "folder": build_tar_archive({"./": None}),
        "nothing": build_tar_archive({}),
    }
    assert_rows(
        run_unpack_archives(spark, contents),
        [(key, "", "no_files", None, None) for key in contents],
    )


def test_load_mode_is_derived_from_full_object_key(spark):
    expected_modes = dict.fromkeys(
        ["df.1.tar.gz", "df..tar.gz", "df.a/b\nc.tar.gz"], "sync"
    )
    expected_modes |= dict.fromkeys(
        ["1.tar.gz", "df.tar.gz", "DF.1.tar.gz", "x/df.1.tar.gz", "df.1.tar.gz\n"],
        "upsert",
    )
    keys_df = create_dataframe(
        spark, [(key,) for key in expected_modes], "key string"
    ).repartition(1)
    assert_rows(keys_df.select("key", get_load_mode("key")), expected_modes.items())


@pytest.fixture
def spool_folder(tmp_path):
    folder = tmp_path / BUCKET
    (folder / "in").mkdir(parents=True)
    archives_in_upload_order = {
        "9.tar.gz": build_tar_archive(
            build_file_pair("a", build_daily_lines([1, 2], 1))
        ),
        "df.5 %20.tar.gz": build_tar_archive(
            build_file_pair("a", build_daily_lines([2, 3], 2))
        ),
        "empty.tar.gz": b"",
        "in/df.1.tar.gz": build_tar_archive(
            build_file_pair("a", build_daily_lines([3], 3))
        ),
    }
    for n, (key, content) in enumerate(archives_in_upload_order.items(), 1):
        (folder / key).write_bytes(content)
        os.utime(folder / key, (day(n).timestamp(),) * 2)
    (tmp_path / "outside.tar.gz").write_bytes(build_tar_archive({}))
    return str(folder)


def test_loads_archives_in_upload_order(new_store, spool_folder):
    report_df = load_spool(new_store, spool_folder)
    assert_rows(
        report_df.filter("code != 'ok'").select("object_key", "code"),
        [("empty.tar.gz", "unreadable")],
    )
    assert_rows(
        new_store.snapshot().observations.select("obs_time", "obs_value"),
        [(day(2), 2), (day(3), 3)],
    )


def test_worker_only_fetches_objects_in_its_bucket(spark, new_store, spool_folder):
    events = [
        build_s3_event("df.5 %20.tar.gz"),
        build_s3_event("empty.tar.gz"),
        build_s3_event("../outside.tar.gz"),
        build_s3_event("in"),
        build_s3_event("x" * 300),
        build_s3_event("9.tar.gz/x"),
        build_s3_event("9.tar.gz", bucket="other.invalid"),
    ]
    polls_df = create_dataframe(
        spark,
        [(n, day(1), build_queue_response([event])) for n, event in enumerate(events)],
        "queue_polls",
    )
    outcomes_df = plan_poll_batch(
        polls_df, spool_folder, new_store.snapshot().catalog
    ).outcomes()
    assert_rows(
        outcomes_df.select("poll_id", "outcome"),
        enumerate(["loaded", "failed"] + ["missing"] * 5),
    )
