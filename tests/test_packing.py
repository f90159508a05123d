import os
import tarfile

import pytest

from gaugeline.plans.archives import load_spool
from gaugeline.plans.packing import archive_landing, pack_spool
from gaugeline.sources.spool import read_spool
from tests.support.deliveries import (
    build_csv,
    build_daily_lines,
    day,
    build_file_pair,
    build_tar_archive,
    write_folders,
)
from tests.support.tables import assert_rows, rows_of


def test_each_archive_is_packed_once(spark, tmp_path):
    table_path = str(tmp_path / "packed.parquet")
    spool_path = str(tmp_path / "spool")
    for objects in [{"1.tar.gz": "", "in/2.tar.gz": "x"}, {}, {"3.tar.gz": "y"}]:
        write_folders(tmp_path, {"spool": objects})
        assert pack_spool(spark, spool_path, table_path) == len(objects)
    assert_rows(read_spool(spark, table_path), rows_of(read_spool(spark, spool_path)))


def test_rejects_table_path_without_parquet_suffix(spark, tmp_path):
    with pytest.raises(ValueError, match=r"\.parquet"):
        pack_spool(spark, str(tmp_path), str(tmp_path / "packed"))


def test_uploads_with_same_key_are_packed_and_loaded_in_order(
    spark, new_store, tmp_path
):
    table_path = str(tmp_path / "packed.parquet")
    archive_path = tmp_path / "spool" / "1.tar.gz"
    archive_path.parent.mkdir()
    for version in (1, 2):
        archive_path.write_bytes(
            build_tar_archive(
                build_file_pair("a", build_daily_lines([version, 3], version))
            )
        )
        os.utime(archive_path, (version, version))
        assert pack_spool(spark, str(archive_path.parent), table_path) == 1
    assert_rows(load_spool(new_store, table_path).select("code"), [("ok",)] * 2)
    assert_rows(
        new_store.snapshot().observations.select("obs_time", "obs_value"),
        [(day(1), 1), (day(2), 2), (day(3), 2)],
    )


@pytest.mark.parametrize(("mode", "prefix"), [("upsert", ""), ("sync", "df.")])
def test_archives_landing_folders_as_standard_tarballs(spark, tmp_path, mode, prefix):
    files = {"a.csv": "\ufeffx\r\n", ".empty": "", f"_old/{'é' * 120}": "y" * 512}
    landing_path = write_folders(tmp_path / "in", {"b": files, "B": files})
    (tmp_path / "in" / "b" / "raw.bin").write_bytes(b"\xff")
    keys_df = archive_landing(
        spark, landing_path, str(tmp_path / "spool"), mode, first_epoch=99
    )
    assert_rows(keys_df, [("B", f"{prefix}99.tar.gz"), ("b", f"{prefix}100.tar.gz")])
    assert len(list((tmp_path / "spool").iterdir())) == 2
    with tarfile.open(tmp_path / "spool" / f"{prefix}100.tar.gz") as archive:
        members = {
            member.name: archive.extractfile(member).read() for member in archive
        }
    assert members == {f"./{name}": text.encode() for name, text in files.items()} | {
        "./raw.bin": b"\xff"
    }
