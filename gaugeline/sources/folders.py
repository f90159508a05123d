"""List, read and write raw files on the executors.

Spark's file sources skip empty files and names that start with `.` or `_`. Both matter to a load: an empty
sidecar invalidates one file, while a missing one blocks its whole folder. These functions therefore use
PyArrow filesystems, which support local and mounted disks, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Sequence
from contextlib import nullcontext, suppress
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import filesystem
from gaugeline.operators.frames import map_rows
from gaugeline.workspace import materialize

BYTES_PER_TASK = 128 << 20

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPEN_COST_BYTES = 64 << 10

# Folders are repartitioned across tasks down to this depth. Deeper folders are listed in their parent's task.
PARALLEL_LISTING_DEPTH = 2

OBJECT_STORES = ("s3", "gcs", "abfs")

LISTING_SCHEMA = "folder_name string, folder_uri string, file_name string, modified_at timestamp, size_bytes bigint"
_CONTENT_SCHEMA = (
    "folder_name string, file_name string, modified_at timestamp, content binary"
)


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path, for use on executors."""
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs, path.rstrip("/")


def _iter_subfolders(folders):
    for _, uri in folders:
        fs, path = open_folder(uri)
        for info in fs.get_file_info(FileSelector(path)):
            if info.type == FileType.Directory:
                yield info.base_name, f"{uri.rstrip('/')}/{quote(info.base_name)}"


def _expand_folders(recursive, entries):
    """Replace each folder entry, identified by a null size, with its contents."""
    for (folder_name, uri), folder_entries in groupby(entries, itemgetter(0, 1)):
        fs, path = open_folder(uri)
        for entry in folder_entries:
            if entry[-1] is not None:
                yield entry
                continue
            for info in fs.get_file_info(
                FileSelector(f"{path}/{entry[2]}".rstrip("/"), recursive=recursive)
            ):
                if info.is_file:
                    yield folder_name, uri, info.path[
                        len(path) + 1 :
                    ], info.mtime, info.size
                elif info.type == FileType.Directory and not recursive:
                    yield folder_name, uri, info.path[len(path) + 1 :], None, None


def _iter_existing_files(candidates):
    for (folder_name, uri), files in groupby(candidates, itemgetter(0, 1)):
        fs, path = open_folder(uri)
        for _, _, file_name in files:
            info = fs.get_file_info(f"{path}/{file_name}")
            if info.is_file:
                yield folder_name, uri, file_name, info.mtime, info.size


def _read_contents(missing_ok, listing):
    open_folder_cached = lru_cache(open_folder)
    for folder_name, uri, file_name, modified_at, size_bytes in listing:
        (fs, path), content = open_folder_cached(uri), b""
        with suppress(FileNotFoundError) if missing_ok else nullcontext():
            if size_bytes:
                with fs.open_input_stream(
                    f"{path}/{file_name}", compression=None
                ) as stream:
                    content = stream.read()
        yield folder_name, file_name, modified_at, content


def _write_chunks(uri, pieces):
    fs, path = open_folder(uri)
    # Write to a temporary path and rename, so a failed or retried task leaves no truncated output file.
    # Object stores skip this: their writes are already atomic, and a rename would require a copy.
    temp_path = (
        None
        if fs.type_name in OBJECT_STORES
        else f"{path}/.draft-{TaskContext.get().taskAttemptId()}"
    )
    for file_name, file_chunks in groupby(pieces, itemgetter(0)):
        with fs.open_output_stream(
            temp_path or f"{path}/{file_name}", compression=None
        ) as stream:
            for _, content in file_chunks:
                stream.write(content)
        if temp_path:
            fs.move(temp_path, f"{path}/{file_name}")
        yield (file_name,)


def _forward_fill_file_names(pieces):
    """Forward-fill file names within each group of (group..., file_name, content) rows, dropping any left unnamed."""
    for _, group_chunks in groupby(pieces, itemgetter(slice(-2))):
        current_name = None
        for *_, file_name, content in group_chunks:
            current_name = file_name or current_name
            if current_name:
                yield current_name, content


def folders_from_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return (folder_name, folder_uri) for each distinct path, using the path itself as the name."""
    names = sorted(set(paths))
    uris = [filesystem.to_uri(spark, name) for name in names]
    columns = {
        "folder_name": pa.array(names, pa.string()),
        "folder_uri": pa.array(uris, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def list_subfolders(spark: SparkSession, root: str) -> DataFrame:
    """List the immediate subfolders of `root` as (folder_name, folder_uri)."""
    return map_rows(
        folders_from_paths(spark, [root]),
        _iter_subfolders,
        "folder_name string, folder_uri string",
    )


def list_files(folders: DataFrame) -> DataFrame:
    """Recursively list the files in each folder, with the relative path as `file_name`.

    Subfolders are listed in parallel. A single folder is listed with one call, and therefore by one task.
    """
    parallelism = folders.sparkSession.sparkContext.defaultParallelism
    entries = folders.selectExpr(
        "*",
        "'' AS file_name",
        "timestamp(NULL) AS modified_at",
        "bigint(NULL) AS size_bytes",
    )
    for depth in range(PARALLEL_LISTING_DEPTH + 1):
        partitioned = entries.repartition(
            parallelism, "folder_uri", "file_name"
        ).sortWithinPartitions("folder_uri")
        entries = map_rows(
            partitioned,
            partial(_expand_folders, depth == PARALLEL_LISTING_DEPTH),
            LISTING_SCHEMA,
        )
    return entries


def with_folder_columns(folder: str, df: DataFrame) -> DataFrame:
    """Add literal `folder_name` and `folder_uri` columns for `folder`."""
    uri = filesystem.to_uri(df.sparkSession, folder)
    return df.withColumns({"folder_name": F.lit(folder), "folder_uri": F.lit(uri)})


def find_files(candidates: DataFrame) -> DataFrame:
    """Return metadata for the (folder_name, folder_uri, file_name) candidates that exist, without listing folders.

    File names that could allow path traversal are ignored.
    """
    safe_candidates = candidates.select(
        "folder_name", "folder_uri", "file_name"
    ).filter(
        r"""
        forall(split(file_name, '/'),
               part -> part NOT IN ('', '.', '..') AND octet_length(part) <= 255 AND NOT contains(part, '\0'))"""
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    partitioned = safe_candidates.repartition(
        parallelism, "file_name"
    ).sortWithinPartitions("folder_uri")
    return map_rows(partitioned, _iter_existing_files, LISTING_SCHEMA)


def open_files(
    listing: DataFrame, num_partitions: int, missing_ok: bool = False
) -> DataFrame:
    """Read the files in a batch or streaming listing as (folder_name, file_name, modified_at, content).

    Files listed with size 0 are not opened.
    """
    partitioned = listing.repartition(num_partitions, "folder_uri", "file_name")
    return map_rows(partitioned, partial(_read_contents, missing_ok), _CONTENT_SCHEMA)


def read_files(listing: DataFrame) -> DataFrame:
    """Read the files in a batch listing, deriving the partition count from the estimated read cost."""
    listing = materialize(listing)
    cost_bytes = (
        listing.selectExpr(f"sum(size_bytes + {OPEN_COST_BYTES})").first()[0] or 0
    )
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return open_files(
        listing,
        max(
            min(parallelism, 1 + cost_bytes // (1 << 20)), cost_bytes // BYTES_PER_TASK
        ),
    )


def write_files(
    pieces: DataFrame,
    folder: str,
    exist_ok: bool = False,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> int:
    """Write (file_name, piece_no, content) chunks to a folder, by default a new one, and return the file count.

    Chunks are streamed in order, so a whole file is never held in memory. If `group_by` columns are given, chunks
    are numbered within their group and file names are forward-filled to avoid a join: a named chunk starts a file
    and unnamed chunks continue it. Groups with no file name are skipped.
    """
    spark = pieces.sparkSession
    (filesystem.make_folder if exist_ok else filesystem.make_new_folder)(spark, folder)
    write = partial(_write_chunks, filesystem.to_uri(spark, folder))
    keys = group_by or ["file_name"]
    partitioned = (
        pieces.repartition(num_partitions, *keys)
        if num_partitions
        else pieces.repartition(*keys)
    )
    ordered = partitioned.sortWithinPartitions(*keys, "piece_no").selectExpr(
        *group_by, "file_name", "binary(content)"
    )
    fill_names = _forward_fill_file_names if group_by else iter
    return map_rows(
        ordered, lambda rows: write(fill_names(rows)), "file_name string"
    ).count()
