"""Tests for parsing JSON sidecars. All documents, including the malformed ones, are synthetic."""

import random

from gaugeline.operators.sidecars import parse_sidecars, valid_sidecars
from tests.support.deliveries import build_landing_rows, build_sidecar
from tests.support.one_by_one import LoadError, parse_sidecar
from tests.support.tables import create_dataframe, rows_of

POINT_JSON_FIELDS = '"type": "Point", "coordinates": [1, 2]'


def run_parse_sidecars(spark, texts):
    files_df = create_dataframe(
        spark,
        build_landing_rows(
            {"b": {f"{n:06}.json": text for n, text in enumerate(texts)}}
        ),
        "landing_files",
    )
    return [row[2:] for row in sorted(rows_of(parse_sidecars(files_df)))]


def test_parses_series_ids_and_site_details(spark):
    text = build_sidecar(
        "KARI",
        coordinates=[175.25, -39.125],
        height=-999.9,
        groundRelationship=-2,
        networkID="ignored",
    )
    ids = ("KARI", "east", "orbit", "none", "none")
    assert run_parse_sidecars(spark, [text]) == [
        ("ok", *ids, "Site KARI", 175.25, -39.125, -999.9, -2)
    ]


def test_missing_properties_use_defaults(spark):
    texts = [
        f"{{{POINT_JSON_FIELDS}}}",
        f'{{{POINT_JSON_FIELDS}, "properties": null}}',
        f'{{{POINT_JSON_FIELDS}, "properties": {{"height": null}}}}',
    ]
    assert (
        run_parse_sidecars(spark, texts)
        == [("ok", "", "", "", "none", "none", "", 1, 2, 0, 0)] * 3
    )


def test_keys_are_case_insensitive_and_last_duplicate_wins(spark):
    text = r"""{"TYPE": "Line", "type": "Point", "Coordinates": [1, 2], "other": {"a": 1, "a": [{}]},
                "properties": {"siteID": "old", "SITEID": " é\"~ ", "name": "12", "sampleID": "null"}}"""
    assert run_parse_sidecars(spark, [text])[0][:7] == (
        "ok",
        ' é"~ ',
        "",
        "",
        "null",
        "none",
        "12",
    )


def test_invalid_sidecars_return_error_codes(spark):
    cases = {
        "bad_json": [
            "",
            "null",
            f"[{{{POINT_JSON_FIELDS}}}]",
            f"﻿{{{POINT_JSON_FIELDS}}}",
            f"{{{POINT_JSON_FIELDS}}} x",
            f"{{{POINT_JSON_FIELDS}}}]",
            f'{{{POINT_JSON_FIELDS}}},{{"end":1}}]',
            f"{{{POINT_JSON_FIELDS},}}",
            f"{{{POINT_JSON_FIELDS}}}".replace('"', "'"),
            f'{{{POINT_JSON_FIELDS}, "x": NaN}}',
            f'{{{POINT_JSON_FIELDS}, "x": 01}}',
            f'{{{POINT_JSON_FIELDS}, "x": "line\nbreak"}}',
            f'{{{POINT_JSON_FIELDS}, "properties": "{{}}"}}',
            f'{{{POINT_JSON_FIELDS}, "properties": []}}',
            f'{{{POINT_JSON_FIELDS}, "properties": [{{}}]}}',
            '{"type": 1}',
            '{"type": "Line", "coordinates": {}}',
            build_sidecar(coordinates="[1, 2]"),
            build_sidecar(coordinates=[[1, 2], [3, 4]]),
            build_sidecar(coordinates=[True, 2]),
            build_sidecar(site=12),
            build_sidecar(height="12"),
            build_sidecar(height=1).replace(": 1\n", ": 1e999\n"),
        ],
        "not_point": [
            "{}",
            '{"type": "point", "coordinates": [1, 2]}',
            '{"type": "Line", "coordinates": [1]}',
        ],
        "bad_coordinates": [
            '{"type": "Point"}',
            build_sidecar(coordinates=[]),
            build_sidecar(coordinates=[1, 2, 3]),
        ],
    }
    texts = [text for case_texts in cases.values() for text in case_texts]
    expected = {
        text: (code, *[None] * 10)
        for code, case_texts in cases.items()
        for text in case_texts
    }
    assert dict(zip(texts, run_parse_sidecars(spark, texts))) == expected


def test_fuzzed_documents_match_strict_reference_parser(spark):
    rng = random.Random(0)

    def generate_fuzzed_sidecar() -> str:
        text = build_sidecar(
            'S"\\', height=-1.5e3, groundRelationship=None, extra=[{"a": True}]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *"\"\\{}[],:0e-. ~'tn"])
                + text[position + rng.choice([0, 1, 1, 6]) :]
            )
        return text

    def get_expected_row(text: str) -> tuple:
        try:
            ids, details = parse_sidecar(text)
        except LoadError as error:
            return str(error), *[None] * 10
        return "ok", *ids, *details

    texts = [generate_fuzzed_sidecar() for _ in range(20_000)]
    assert [
        (text, row)
        for text, row in zip(texts, run_parse_sidecars(spark, texts))
        if row != get_expected_row(text)
    ] == []


def test_filtering_on_code_does_not_reparse_documents(spark, sample_dir, capsys):
    valid_sidecars(spark.read.parquet(f"{sample_dir}/landing_files.parquet")).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("regexp_replace") == 1
