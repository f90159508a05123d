"""Read and write WARC files (ISO 28500) as DataFrames with a binary `record` column."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.tables import materialise_table, task_count
from gaugeline.operators.frames import map_rows
from gaugeline.sources.folders import (
    list_files,
    folders_from_paths,
    open_folder,
    write_files,
)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_READ_BYTES = 1 << 20


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, headers in their original order and case, and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        head, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def lookup(self) -> dict[str, str]:
        """Map each lowercased header name to its first value."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(label: str | None, data: bytes) -> bool | None:
    """Check `data` against a base32 or hex `algorithm:value` digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (label or "").lower().partition(":")
    if algorithm.replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm.replace("-", ""), data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def render_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty headers and setting `Content-Length` from `block`."""
    fields = headers | {"Content-Length": str(len(block))}
    lines = "".join(
        f"{name}: {' '.join(value.split('\r'))}\r\n"
        for name, value in fields.items()
        if value
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline():
        if not line.strip():
            continue
        parts = [line]
        while line.strip():
            parts.append(line := stream.readline())
        length_match = (
            _CONTENT_LENGTH.search(b"".join(parts))
            if parts[0].startswith(b"WARC/")
            else None
        )
        remaining_bytes = int(length_match[1]) if length_match else 0
        while remaining_bytes and (
            data := stream.read(min(remaining_bytes, _READ_BYTES))
        ):
            parts.append(data)
            remaining_bytes -= len(data)
        yield b"".join(parts) + (b"" if remaining_bytes else b"\r\n\r\n")


def _read_files(files):
    for uri, name in files:
        fs, path = open_folder(uri)
        with fs.open_input_stream(f"{path}/{name}", compression=None) as file:
            stream = io.BufferedReader(file, _READ_BYTES)
            record_no = 0
            try:
                for record in _iter_records(
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
                ):
                    yield name, record_no, record
                    record_no += 1
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield name, record_no, None


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a folder as (file_name, record_no, record) rows.

    Files are streamed, so a task holds one record at a time. Text between records is returned as separate rows. A
    corrupt or truncated gzip stream produces a final row with a null `record` for that file.
    """
    listing = list_files(folders_from_paths(spark, [folder]))
    files = materialise_table(
        listing.filter(F.col("file_name").rlike(r"\.warc(\.gz)?$")).select(
            "folder_uri", "file_name"
        )
    )
    partitioned_files = files.repartition(
        max(task_count(spark), files.count()), "file_name"
    )
    return map_rows(
        partitioned_files,
        _read_files,
        "file_name string, record_no bigint, record binary",
    )


def write_warc(records: DataFrame, folder: str, bytes_per_file: int = 1 << 30) -> int:
    """Write the non-null `record`s to `.warc.gz` files in a new folder, and return the number of files.

    Each record is a separate gzip member. Its hash determines its output file and its position in that file.
    """
    records = materialise_table(records.select("record").dropna())
    num_files = (
        1 + (records.agg(F.sum(F.length("record"))).first()[0] or 0) // bytes_per_file
    )
    file_name_expr = f"format_string('part-%06d.warc.gz', pmod(xxhash64(record), {num_files})) AS file_name"
    keyed_records = records.selectExpr(
        file_name_expr, "xxhash64(record) AS piece_no", "record"
    )

    def compress_records(rows):
        return (
            (name, sort_key, gzip.compress(record, compresslevel=6, mtime=0))
            for name, sort_key, record in rows
        )

    gzip_members = map_rows(
        keyed_records,
        compress_records,
        "file_name string, piece_no bigint, content binary",
    )
    return write_files(gzip_members, folder)
