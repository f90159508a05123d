from gaugeline.cli import main
from tests.support.deliveries import (
    build_daily_lines,
    day,
    build_file_pair,
    build_tar_archive,
    write_folders,
)
from tests.support.tables import assert_rows


def test_validate_prints_errors_and_exits_nonzero(spark, tmp_path, capsys):
    root = write_folders(
        tmp_path / "in",
        {
            "good": build_file_pair("a", build_daily_lines([1])),
            "bad": build_file_pair("a", build_daily_lines([1], "nan")),
        },
    )
    assert main(["validate", "--folder", f"{root}/good"], spark) == 0
    assert (
        main(
            ["validate", "--landing", root, "--report", str(tmp_path / "report")], spark
        )
        == 1
    )
    assert 'a value is NaN: row 1: "nan"' in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "report")).count() == 2


def test_load_ingest_and_export(spark, new_store, tmp_path):
    store_args = ["--store", new_store.path]
    load_args = [
        "load",
        "--landing",
        write_folders(
            tmp_path / "in",
            {"b": build_file_pair("a", build_daily_lines([1], 0.12345678))},
        ),
        *store_args,
    ]
    assert main([*load_args, "--dry-run"], spark) == 0
    assert new_store.snapshot().number == 0
    assert main([*load_args, "--delete-first"], spark) == 0

    (tmp_path / "spool").mkdir()
    (tmp_path / "spool" / "1.tar.gz").write_bytes(
        build_tar_archive(build_file_pair("a", build_daily_lines([2], 2)))
    )
    ingest_args = [
        "ingest",
        "--spool",
        str(tmp_path / "spool"),
        "--progress",
        str(tmp_path / "progress"),
        *store_args,
    ]
    assert main(ingest_args, spark) == 0
    assert_rows(
        new_store.snapshot().observations.select("obs_time", "obs_value"),
        [(day(1), 0.123457), (day(2), 2)],
    )

    assert main(["export", "--to", str(tmp_path / "out"), *store_args], spark) == 0
    assert sorted(path.suffix for path in (tmp_path / "out").iterdir()) == [
        ".csv",
        ".json",
    ]
    assert (
        main(
            [
                "archive",
                "--folder",
                str(tmp_path / "out"),
                "--to",
                str(tmp_path / "again"),
            ],
            spark,
        )
        == 0
    )
    assert main(["audit-nulls", *store_args], spark) == 0
