"""A loader that takes one file at a time and keeps its store in dictionaries. The jobs must agree with it."""

import csv
import gzip
import io
import json
import math
import re
import tarfile
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from fractions import Fraction

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)T(\d\d?):(\d\d):(\d\d)(?:[.,](\d+))?(?:Z|([+-])(\d\d):(\d\d))",
    re.ASCII,
)
_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
_CSV_RECORD_PATTERN = re.compile(",".join([r'([^",]*|"([^"]|"")*")'] * 3))


class LoadError(Exception):
    """The code of the fault that stops a load."""


@dataclass
class Reading:
    second: datetime
    offset: timedelta
    time: datetime
    value: float
    error: float


def parse_json_object(text, fold_keys=False) -> dict | None:
    def as_dict(pairs):
        return {key.lower() if fold_keys else key: value for key, value in pairs}

    try:
        document = json.loads(
            text, object_pairs_hook=as_dict, parse_int=float, parse_constant=int
        )
    except (ValueError, TypeError):
        return None
    return document if isinstance(document, dict) else None


def _validate_type_or_default(value, kind):
    if value is not None and (
        not isinstance(value, kind) or value in (math.inf, -math.inf)
    ):
        raise LoadError("bad_json")
    return value or kind()


def parse_sidecar(text: str) -> tuple[tuple, tuple]:
    """The five IDs, and the details of the site."""
    document = parse_json_object(text, fold_keys=True)
    if document is None:
        raise LoadError("bad_json")
    properties = _validate_type_or_default(document.get("properties"), dict)
    keys = ["siteid", "typeid", "methodid", "sampleid", "systemid", "name"]
    site, type_id, method, sample, system, name = [
        _validate_type_or_default(properties.get(key), str) for key in keys
    ]
    heights = [
        _validate_type_or_default(properties.get(key), float)
        for key in ("height", "groundrelationship")
    ]
    coordinates = [
        _validate_type_or_default(each, float)
        for each in _validate_type_or_default(document.get("coordinates"), list)
    ]
    if _validate_type_or_default(document.get("type"), str) != "Point":
        raise LoadError("not_point")
    if len(coordinates) != 2:
        raise LoadError("bad_coordinates")
    return (site, type_id, method, sample or "none", system or "none"), (
        name,
        *coordinates,
        *heights,
    )


def _parse_timestamp(text: str) -> tuple[datetime, timedelta, datetime]:
    try:
        *clock, fraction, sign, hours, minutes = _TIMESTAMP_PATTERN.fullmatch(
            text
        ).groups("0")
        offset = (datetime(1, 1, 1, int(hours), int(minutes)) - datetime.min) * (
            -1 if sign == "-" else 1
        )
        second = datetime(*map(int, clock), tzinfo=UTC) - offset
    except (AttributeError, ValueError):
        raise LoadError("bad_time") from None
    return (
        second,
        offset,
        second + timedelta(microseconds=round(Fraction(f"0.{fraction}") * 10**6)),
    )


def _parse_number(text: str, field: str) -> float:
    if not _NUMBER_PATTERN.fullmatch(text) or math.isinf(float(text)):
        raise LoadError(f"nan_{field}" if text.lower() == "nan" else f"bad_{field}")
    return float(text)


def parse_csv_readings(text: str) -> list[Reading]:
    lines = [
        line.removesuffix("\r") for line in text.split("\n") if line not in ("", "\r")
    ]
    if not lines or not all(map(_CSV_RECORD_PATTERN.fullmatch, lines)):
        raise LoadError("csv_shape")
    return [
        Reading(
            *_parse_timestamp(time),
            _parse_number(value, "value"),
            _parse_number(error, "error"),
        )
        for time, value, error in csv.reader(lines[1:])
    ]


def read_archive(content: bytes) -> dict[str, bytes] | None:
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(content)), mode="r:"
        ) as archive:
            return {
                each.name.removeprefix("./"): archive.extractfile(each).read()
                for each in archive
                if each.isfile()
            }
    except (tarfile.TarError, OSError, EOFError):
        return None


def _get_string_at_path(document, *path):
    try:
        for step in path:
            document = document[step]
    except (LookupError, TypeError):
        return None
    return document if isinstance(document, str) else None
