"""Pack small files into Parquet tables, which batch and streaming loads also accept, or into spool archives.

Repeatedly opening millions of small files is slow. Each run of `pack_landing` or `pack_spool` lists the files on
the executors and appends new or modified ones to the table, including empty and hidden files.
"""

import gzip
import tarfile
import time

from pyspark.sql import DataFrame, SparkSession

from gaugeline import filesystem
from gaugeline.operators.frames import map_rows
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.ordering import with_global_row_number
from gaugeline.schemas import LOAD_MODES, SYNC, UPSERT
from gaugeline.sources import folders
from gaugeline.sources.landing import (
    RESENT_MARK,
    Landing,
    is_packed,
    list_landing,
    read_landing,
    read_listed_files,
)
from gaugeline.sources.spool import list_spool, read_listed_archives
from gaugeline.sources.tables import is_table_path, read_with_schema, table_writer
from gaugeline.workspace import materialize, scratch_scope

_END_OF_ARCHIVE = gzip.compress(bytes(2 * tarfile.BLOCKSIZE), mtime=0)


def _read_packed_table(
    spark: SparkSession, table_path: str, schema_name: str
) -> DataFrame:
    if not is_table_path(table_path):
        raise ValueError(
            f"The name of a packed table must end in .parquet, unlike {table_path!r}."
        )
    filesystem.make_folder(spark, table_path)
    return read_with_schema(spark, table_path, schema_name)


def _find_unpacked_files(listing: DataFrame, packed: DataFrame) -> DataFrame:
    return materialize(
        listing.join(packed, packed.columns, "left_anti").select(*listing.columns)
    )


def _append(df: DataFrame, table_path: str) -> int:
    row_count = df.count()
    if row_count:
        table_writer(df).mode("append").parquet(table_path)
    return row_count


def pack_landing(spark: SparkSession, landing: Landing, table_path: str) -> int:
    """Append new and modified landing files to a packed table, and return the number added."""
    with scratch_scope(spark):
        packed = (
            _read_packed_table(spark, table_path, "landing_files")
            .withColumnRenamed("batch_dir", "folder_name")
            .drop("file_text")
        )
        new_files = _find_unpacked_files(list_landing(spark, landing), packed)
        if not new_files.join(
            packed, ["folder_name", "file_name"], "left_semi"
        ).isEmpty():
            filesystem.make_folder(spark, f"{table_path}/{RESENT_MARK}")
        return _append(read_listed_files(new_files), table_path)


def pack_spool(spark: SparkSession, spool: str, table_path: str) -> int:
    """Append new spool uploads, including re-uploads of existing keys, to a packed table, and return the number added.

    Drain any stream reading the table between runs rather than during one, so that it sees archives in order.
    """
    with scratch_scope(spark):
        packed = _read_packed_table(spark, table_path, "spool_archives").selectExpr(
            "object_key file_name", "uploaded_at modified_at"
        )
        return _append(
            read_listed_archives(
                _find_unpacked_files(list_spool(spark, spool), packed), spool
            ),
            table_path,
        )


def _compress_members(files):
    for batch_dir, file_name, mtime, content in files:
        member = tarfile.TarInfo(f"./{file_name}")
        member.size, member.mtime = len(content), mtime
        entry = (
            member.tobuf(tarfile.PAX_FORMAT, "utf-8")
            + content
            + bytes(-len(content) % tarfile.BLOCKSIZE)
        )
        yield batch_dir, file_name, gzip.compress(entry, compresslevel=6, mtime=0)


def archive_landing(
    spark: SparkSession,
    landing: Landing,
    spool: str,
    mode: str = UPSERT,
    first_epoch: int | None = None,
) -> DataFrame:
    """Write each folder, with all its files unchanged, as one archive in a new spool. Returns (batch_dir, object_key).

    Object keys encode `mode` and an epoch second that increments in folder order from `first_epoch` (default: now).
    An archive appears under its key only once fully written. Each file is a separate gzip member, so a large
    folder can be compressed in parallel.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"The mode must be one of {LOAD_MODES}, not {mode!r}.")
    files = (
        read_landing(spark, landing)
        if is_packed(landing)
        else folders.read_files(list_landing(spark, landing))
    )
    files = files.toDF("batch_dir", "file_name", "modified_at", "content")
    contents = files.selectExpr(
        "batch_dir", "file_name", "unix_seconds(modified_at)", "binary(content)"
    )
    members = materialize(
        map_rows(
            contents,
            _compress_members,
            "batch_dir string, member string, content binary",
        )
    )
    first_epoch = int(time.time()) if first_epoch is None else first_epoch
    numbered = with_global_row_number(
        members.select("batch_dir").distinct(), ["batch_dir"], "epoch", first_epoch
    )
    key_expr = (
        f"concat('{'df.' if mode == SYNC else ''}', epoch, '.tar.gz') AS object_key"
    )
    keys = materialize(numbered.selectExpr("batch_dir", key_expr))
    chunks = lookup_join(members, keys, ["batch_dir"]).selectExpr(
        "object_key", "struct(0, member)", "content"
    )
    trailers = keys.selectExpr(
        "object_key", "struct(1, '' AS member)", f"X'{_END_OF_ARCHIVE.hex()}'"
    )
    folders.write_files(
        chunks.union(trailers).toDF("file_name", "piece_no", "content"), spool
    )
    return keys
