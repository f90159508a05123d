"""Tests for parsing observation files. All lines, including the malformed ones, are synthetic."""

import math
import random
import struct
from datetime import UTC, datetime

import pytest

from gaugeline.functions import numbers, times
from gaugeline.operators.records import parse_records
from gaugeline.operators.validation import summarise_records
from tests.support.deliveries import build_csv, build_landing_rows
from tests.support.tables import assert_rows, create_dataframe, rows_of


def create_landing_df(spark, files):
    return create_dataframe(
        spark, build_landing_rows({"batch": files}), "landing_files"
    )


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def parse_csv_lines(spark, lines, *columns):
    records_df = parse_records(create_landing_df(spark, {"a.csv": build_csv(*lines)}))
    return rows_of(records_df.filter("row_no > 0").orderBy("row_no").select(*columns))


def test_fields_are_unquoted_but_never_trimmed(spark):
    cases = {
        "a, b ,": ("a", " b ", ""),
        '"a,b","say ""hi""",""': ("a,b", 'say "hi"', ""),
        '"""",\\,#': ('"', "\\", "#"),
        "﻿a,b\r,c\r\r": ("﻿a", "b\r", "c\r"),
        "a ,b\x85,c\x00": ("a ", "b\x85", "c\x00"),
        '"' + 'x""' * 50_000 + '",b,c': ('x"' * 50_000, "b", "c"),
        **dict.fromkeys(
            [
                "a,b",
                "a,b,c,",
                "  ",
                'a"b,c,d',
                '"a"b,c,d',
                ' "a",b,c',
                '"a,b,c',
                'a,b,"c',
            ],
            (None,) * 3,
        ),
    }
    assert parse_csv_lines(spark, cases, "time_raw", "value_raw", "error_raw") == list(
        cases.values()
    )


def test_parses_valid_timestamps_and_rejects_invalid(spark):
    valid = {
        "2024-02-29T23:59:59Z": (utc_datetime(2024, 2, 29, 23, 59, 59), 0),
        "2024-01-01T7:05:06.5Z": (utc_datetime(2024, 1, 1, 7, 5, 6, 500_000), 0),
        '"2024-01-01T00:00:00,25-00:00"': (
            utc_datetime(2024, 1, 1, 0, 0, 0, 250_000),
            0,
        ),
        "2024-01-01T00:00:00+23:59": (utc_datetime(2023, 12, 31, 0, 1), 1439),
        "2024-01-01T0:00:00.123456499-03:30": (
            utc_datetime(2024, 1, 1, 3, 30, 0, 123_456),
            -210,
        ),
        "2024-12-31T23:59:59.9999995001Z": (utc_datetime(2025, 1, 1), 0),
        "1969-12-31T23:59:59.25Z": (utc_datetime(1969, 12, 31, 23, 59, 59, 250_000), 0),
        "1582-10-10T00:00:00Z": (utc_datetime(1582, 10, 10), 0),
    }
    invalid = [
        "",
        "2023-02-29T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "2024-01-00T00:00:00Z",
        "24-01-01T00:00:00Z",
        "2024-01-01",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00+0100",
        "2024-01-01T00:00:00+24:00",
        "2024-01-01T00:00:00Z ",
        "２024-01-01T00:00:00Z",
    ]
    actual = parse_csv_lines(
        spark,
        [f"{text},1,1" for text in [*valid, *invalid]],
        "obs_time",
        "offset_minutes",
        "code",
    )
    assert actual == [(*row, "ok") for row in valid.values()] + [
        (None, None, "bad_time")
    ] * len(invalid)


def test_parses_valid_numbers_and_rejects_invalid(spark):
    valid = [
        "1",
        "+.5",
        "5.",
        "-1.25E-3",
        "1e-400",
        "0.1" + "0" * 40 + "1",
        "1.7976931348623157e308",
    ]
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        " 1",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "Inf",
        "-nan",
        "1e999",
        "−1",
    ]
    lines = [
        f"2024-01-01T00:00:00Z,{text},1" for text in [*valid, *invalid, "nan", "NaN"]
    ]
    expected = [(float(text), "ok") for text in valid] + [(None, "bad_value")] * len(
        invalid
    )
    expected += [(None, "nan_value")] * 2
    assert parse_csv_lines(spark, lines, "obs_value", "code") == expected


def test_negative_zero_is_normalized(spark):
    [(value,)] = parse_csv_lines(spark, ["2024-01-01T00:00:00Z,-0.00,1"], "obs_value")
    assert math.copysign(1, value) == 1


def test_format_six_decimals_matches_printf(spark):
    rng = random.Random(0)
    near_ties = [
        (rng.randrange(10**digits) + 0.5) / 1e6
        for digits in range(1, 18)
        for _ in range(2000)
    ]
    values = near_ties + [
        math.nextafter(value, direction)
        for value in near_ties
        for direction in (0, math.inf)
    ]
    values += [
        n / 128 + base for n in range(500) for base in (0, 2**31, 2**32, 2**33 - 2)
    ]
    values += filter(
        math.isfinite, (struct.unpack("d", rng.randbytes(8))[0] for _ in range(20_000))
    )
    values += [-value for value in values]
    rounded_df = create_dataframe(
        spark, [(value,) for value in values], "x double"
    ).select("x", numbers.format_six_decimals("x"))
    assert [
        (x, y) for x, y in rows_of(rounded_df) if repr(y) != repr(float(f"{x:f}") + 0.0)
    ] == []


def test_time_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        utc_datetime(1969, 12, 31, 23, 59, 59, 999_999),
        utc_datetime(1970, 1, 1),
        utc_datetime(2024, 9, 28, 14, 0, 0, 5),
        utc_datetime(999, 1, 2),
    ]
    df = create_dataframe(
        spark, [(timestamp,) for timestamp in timestamps], "t timestamp"
    )
    assert_rows(
        df.select(
            times.truncate_to_second("t"),
            times.utc_date("t"),
            times.format_rfc3339("t"),
        ),
        [
            (
                t.replace(microsecond=0),
                t.date(),
                t.isoformat(timespec="microseconds")[:-6] + "Z",
            )
            for t in timestamps
        ],
    )
