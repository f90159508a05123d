"""Read the spool: a bucket of gzip-compressed tar archives, each containing one batch of files."""

import gzip
import io
import tarfile
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import filesystem
from gaugeline.operators.frames import map_rows
from gaugeline.operators.sizes import has_sufficient_parallelism
from gaugeline.schemas import SYNC, UPSERT
from gaugeline.sources import folders
from gaugeline.sources.folder_feed import FolderFeed
from gaugeline.sources.tables import is_table_path, read_with_schema, stream_with_schema
from gaugeline.workspace import materialize

OBJECT_KEY = ["bucket_name", "object_key"]

# Senders request a sync by naming the archive df.<anything>.tar.gz ("delete first").
SYNC_KEY_PATTERN = "df.%.tar.gz"

# Members are buffered in memory until their archive is validated. Those beyond this limit are decompressed again.
WAITING_BYTES = 256 << 20

# Spark's maximum string size.
_MAX_STRING_BYTES = (1 << 31) - 16

_MEMBER_SCHEMA = "file_name string, status string, size_bytes bigint, file_text string"


def upload_name() -> Column:
    """Build a unique upload identifier from the upload time, bucket name and object key."""
    return F.expr(
        "concat(unix_micros(uploaded_at), '/', url_encode(bucket_name), '/', object_key)"
    )


def parse_upload_name(name: str) -> dict[str, str]:
    """Return SQL expressions that split an `upload_name` into its source columns."""
    parts = f"split({name}, '/', 3)"
    return {
        "uploaded_at": f"timestamp_micros(bigint({parts}[0]))",
        "bucket_name": f"url_decode({parts}[1])",
        "object_key": f"{parts}[2]",
    }


def get_load_mode(object_key: str) -> Column:
    """Derive an archive's load mode from a case-sensitive match on its full object key."""
    return F.expr(f"IF({object_key} LIKE '{SYNC_KEY_PATTERN}', '{SYNC}', '{UPSERT}')")


def get_bucket_name(spool: str) -> str:
    """Return the bucket of a location such as `s3a://bucket`, falling back to the folder name."""
    return urlsplit(spool).netloc or spool.rstrip("/").rpartition("/")[2]


def _as_archives(files: DataFrame, spool: str) -> DataFrame:
    return files.select(
        F.col("file_name").alias("object_key"),
        F.lit(get_bucket_name(spool)).alias("bucket_name"),
        F.col("modified_at").alias("uploaded_at"),
        F.col("content").alias("archive_bytes"),
    )


def read_listed_archives(listing: DataFrame, spool: str) -> DataFrame:
    return materialize(_as_archives(folders.read_files(listing), spool))


def list_spool(spark: SparkSession, spool: str) -> DataFrame:
    return folders.list_files(folders.folders_from_paths(spark, [spool]))


def read_spool(spark: SparkSession, spool: str) -> DataFrame:
    """Read a bucket, a folder or a packed `.parquet` table as (object_key, bucket_name, uploaded_at, archive_bytes)."""
    if is_table_path(spool):
        return read_with_schema(spark, spool, "spool_archives")
    return read_listed_archives(list_spool(spark, spool), spool)


def stream_spool(
    spark: SparkSession, spool: str, files_per_batch: int | None = None
) -> DataFrame | FolderFeed:
    """Stream new and re-uploaded archives from a spool. `files_per_batch` applies to the files of a packed table."""
    if is_table_path(spool):
        return stream_with_schema(spark, spool, "spool_archives", files_per_batch)
    return FolderFeed(
        spark, partial(list_spool, spark, spool), partial(_as_archives, spool=spool)
    )


class Buckets:
    """Individual archive files at a location such as `s3a://{bucket}` or `/data/spools/{bucket}`.

    Each archive is fetched from the requested bucket. A location without `{bucket}` serves only its own bucket.
    """

    def __init__(self, location: str):
        self.location = location

    def locate(self, objects: DataFrame) -> DataFrame:
        """Keep the (bucket_name, object_key) rows this location can serve, and add `folder_uri` and `file_name`."""
        objects = objects.withColumn("file_name", F.col("object_key"))
        if "{bucket}" not in self.location:
            return folders.with_folder_columns(
                self.location,
                objects.filter(F.col("bucket_name") == get_bucket_name(self.location)),
            )
        uri = self.location
        if not urlsplit(uri).scheme:
            uri = filesystem.to_uri(objects.sparkSession, uri).replace(
                quote("{bucket}"), "{bucket}"
            )
        valid_objects = objects.filter(
            F.col("bucket_name").rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,254}\z")
        )
        return valid_objects.withColumn(
            "folder_uri", F.replace(F.lit(uri), F.lit("{bucket}"), "bucket_name")
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        paths = self.locate(requests.select(*OBJECT_KEY).distinct()).withColumn(
            "folder_name", F.col("bucket_name")
        )
        files = folders.read_files(folders.find_files(paths)).join(
            paths, ["folder_name", "file_name"]
        )
        return materialize(
            files.selectExpr(
                *OBJECT_KEY, "modified_at AS uploaded_at", "content AS archive_bytes"
            )
        )


def fetch_archives(spool: str | Buckets, requests: DataFrame) -> DataFrame:
    """Return the latest upload for each (bucket_name, object_key) in `requests`."""
    if isinstance(spool, Buckets):
        return spool.fetch(requests)
    if not is_table_path(spool):
        return Buckets(spool).fetch(requests)
    archives = read_spool(requests.sparkSession, spool)
    uploads = archives.join(requests, OBJECT_KEY, "left_semi").groupBy(*OBJECT_KEY)
    uploads = materialize(uploads.agg(F.max("uploaded_at").alias("uploaded_at")))
    # Rows are appended in upload order, so filtering on upload time skips reading the bytes of older archives.
    start, end = uploads.selectExpr(
        "unix_micros(min(uploaded_at))", "unix_micros(max(uploaded_at))"
    ).first()
    in_range = archives.filter(
        F.col("uploaded_at").between(
            *(F.timestamp_micros(F.lit(ts)) for ts in (start, end))
        )
    )
    return in_range.join(uploads, uploads.columns, "left_semi")


class _GzipReader(gzip.GzipFile):
    last_read = b""

    def read(self, size: int = -1) -> bytes:
        self.last_read = super().read(size)
        return self.last_read


def _iter_regular_files(
    content: bytes,
) -> Iterator[tuple[str, tarfile.TarInfo, tarfile.TarFile]]:
    """Yield an archive's regular files in one forward pass. Raise if any part of it is corrupt or truncated."""
    stream = _GzipReader(fileobj=io.BytesIO(content))
    archive = tarfile.TarFile(fileobj=stream, encoding="utf-8", errors="replace")
    while member := archive.next():
        archive.members.clear()
        if member.size < 0 or archive.offset <= member.offset:
            raise tarfile.ReadError("a header points backwards")
        if member.isreg():
            yield member.name.removeprefix("./"), member, archive
    # tarfile also stops silently at a truncated or corrupt header. Only a zero block marks a valid end of archive.
    if stream.last_read != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("no end-of-archive block")
    stream.seek(0, io.SEEK_END)


def _index_members(
    content: bytes, open_clutter: bool
) -> dict[str, tuple[int, bytes | None]]:
    """Map each file name to the (offset, data) of its last member. Data is None once the buffer limit is exceeded."""
    members, total_bytes = {}, 0
    for name, member, archive in _iter_regular_files(content):
        if open_clutter or (name.endswith((".csv", ".json")) and "/" not in name):
            if member.size > _MAX_STRING_BYTES:
                raise tarfile.ReadError("a member does not fit in a string")
            data = archive.extractfile(member).read()
            total_bytes = total_bytes + member.size
            members[name] = member.offset, (
                data if total_bytes <= WAITING_BYTES else None
            )
    return members


def _extract_members(open_clutter, archives):
    for key, content in archives:
        try:
            members = _index_members(content, open_clutter)
        except Exception:
            # Parsing happens entirely in memory, so any failure is attributed to the archive.
            yield key, "", "unreadable", None, None
            continue
        if not members:
            yield key, "", "no_files", None, None
        for name, (_, data) in members.items():
            if data is not None:
                yield key, name, "ok", len(data), data.decode(errors="replace")
        unbuffered_offsets = {
            offset for offset, data in members.values() if data is None
        }
        for name, member, archive in (
            _iter_regular_files(content) if unbuffered_offsets else ()
        ):
            if member.offset in unbuffered_offsets:
                yield key, name, "ok", member.size, archive.extractfile(
                    member
                ).read().decode(errors="replace")


def unpack_archives(
    archives: DataFrame, key: str = "object_key", open_clutter: bool = True
) -> DataFrame:
    """Extract archives in memory into one row per regular file: (`key`, file_name, status, size_bytes, file_text).

    If members share a name, the last is kept, as when extracting to disk. An archive that is not a complete
    gzip-compressed tar yields a single `unreadable` row, and one without files a single `no_files` row.
    If `open_clutter` is false, only top-level `.csv` and `.json` files are included.
    """
    contents = archives.select(key, "archive_bytes")
    if not has_sufficient_parallelism(archives):
        contents = contents.hint("rebalance", key)
    return map_rows(
        contents,
        partial(_extract_members, open_clutter),
        f"{key} string, {_MEMBER_SCHEMA}",
    )
