"""Builders for test files, archives and queue responses. All sites, buckets and receipt handles are synthetic."""

import gzip
import io
import json
import tarfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

BUCKET = "spool.invalid"
CSV_HEADER = "date time,shift (mm),error (mm)"

CATALOG = {
    "obs_types": [
        (1, "east", "eastward shift", "", "mm", "millimetres"),
        (2, "CO", "carbon monoxide", "", "ppm", "millionths"),
        (3, "Co", "cobalt", "", "µg/L", "micrograms a litre"),
    ],
    "obs_methods": [
        (1, "orbit", "", "", ""),
        (2, "tape", "", "", ""),
        (3, "lab", "", "", ""),
    ],
    "type_methods": [(1, 1), (1, 2), (2, 3), (3, 3)],
    "sample_systems": [(1, "none", ""), (2, "bottles", ""), (3, "bottles", "")],
    "obs_samples": [(1, 1, "none"), (2, 3, "W1"), (3, 2, "W1"), (4, 2, "W2")],
}


def day(day_number: float, **timedelta_kwargs) -> datetime:
    """Return the UTC timestamp for a day number (1 is 2025-01-01), plus an optional offset."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        days=day_number - 1, **timedelta_kwargs
    )


def build_sidecar(
    site="A", type_id="east", method="orbit", coordinates=(170.5, -40.25), **properties
) -> str:
    all_properties = {
        "siteID": site,
        "typeID": type_id,
        "methodID": method,
        "name": f"Site {site}",
        **properties,
    }
    return json.dumps(
        {"type": "Point", "coordinates": coordinates, "properties": all_properties},
        indent=1,
    )


def build_csv(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (CSV_HEADER, *lines))


def build_daily_lines(days, value=1.0) -> list[str]:
    return [f"{day(day_number):%Y-%m-%dT%H:%M:%SZ},{value},0.5" for day_number in days]


def build_file_pair(stem: str, lines: list[str], **sidecar_kwargs) -> dict[str, str]:
    return {
        f"{stem}.csv": build_csv(*lines),
        f"{stem}.json": build_sidecar(**sidecar_kwargs),
    }


def build_landing_rows(folders: dict[str, dict[str, str]]) -> list[tuple]:
    return [
        (folder, name, day(1), text)
        for folder, files in folders.items()
        for name, text in files.items()
    ]


def write_folders(root: Path, folders: dict[str, dict[str, str]]) -> str:
    for folder, name, _, text in build_landing_rows(folders):
        (root / folder / name).parent.mkdir(parents=True, exist_ok=True)
        (root / folder / name).write_bytes(text.encode())
    return str(root)


def build_tar_archive(members, mode: str = "w:gz") -> bytes:
    """Build a tar archive from (name, content) members. A member whose content is None becomes a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            data = content.encode() if isinstance(content, str) else content or b""
            member = tarfile.TarInfo(name)
            member.size, member.type = len(data), (
                tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            )
            archive.addfile(member, io.BytesIO(data))
    return buffer.getvalue()


def build_malicious_archives() -> dict[str, bytes]:
    """Build small archives crafted to exhaust a reader's stack or memory."""
    long_name_header = tarfile.TarInfo("x" * 200).tobuf(tarfile.GNU_FORMAT)[
        : 2 * tarfile.BLOCKSIZE
    ]
    sparse_member = tarfile.TarInfo("raw.bin")
    sparse_member.pax_headers = {
        "GNU.sparse.map": "0,0",
        "GNU.sparse.size": str(1 << 50),
    }
    sparse_tar = sparse_member.tobuf(tarfile.PAX_FORMAT) + bytes(2 * tarfile.BLOCKSIZE)
    return {
        "endless names": gzip.compress(long_name_header * 2000),
        "sparse": gzip.compress(sparse_tar),
    }


def build_s3_event(key, name="ObjectCreated:Put", bucket=BUCKET) -> dict:
    return {
        "eventName": name,
        "s3": {"bucket": {"name": bucket}, "object": {"key": key}},
    }


def build_queue_response(*messages: list, receipt="receipt") -> str:
    """Build a queue response with one message per list of events."""
    bodies = [json.dumps({"Records": events}) for events in messages]
    return json.dumps(
        {"Messages": [{"ReceiptHandle": receipt, "Body": body} for body in bodies]}
    )


def build_staged_row(
    delivery_id,
    row_no,
    obs_time,
    value=1.0,
    site="A",
    type_id="east",
    method="orbit",
    error=0.5,
) -> tuple:
    return (
        delivery_id,
        row_no,
        day(20),
        site,
        type_id,
        method,
        None,
        "",
        obs_time,
        value,
        error,
    )


def build_site_row(
    site_pk: int, site_id: str, longitude=170.5, latitude=-40.25
) -> tuple:
    return (
        site_pk,
        site_id,
        f"Site {site_id}",
        {"longitude": longitude, "latitude": latitude, "srid": 4326},
        0.0,
        0.0,
    )
