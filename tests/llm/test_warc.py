"""All URLs, cookies and pages are synthetic test data, and some records are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import time
from email import message_from_bytes

import pytest

from gaugeline.llm.derivatives import build_derivatives
from gaugeline.llm.warc import read_warc, write_warc
from gaugeline.llm.web_pages import parse_page
from tests.llm.corpus import generate_text
from tests.support.tables import assert_rows, create_dataframe, rows_of

PAGE = """<!DOCTYPE html><html><head><meta name=robots content='no>index'><TITLE>Caf&eacute;</TITLE>
<script>var end = "</p>";</script><style>p {}</style></head><body><!-- <a href="/hidden">no</a> -->
<h1>Menu</h1><p>Tea <b>and</b>
  <a href="/cake?a=1&amp;b=2">crème</a><br>1 < 2<img src=cup.png alt="A cup"></body></html>"""
TEXT = "Café\nMenu\nTea and crème\n1 < 2"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warc_record(block, kind="response", name="1", more=""):
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
    header += f"WARC-Target-URI: https://pages.invalid/{name}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def build_response_record(body, headers="Content-Type: text/html", **record_kwargs):
    return build_warc_record(
        f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body, **record_kwargs
    )


def parse_and_validate_record(record):
    """Parse a record's headers and block with the standard library, verifying the block length and digest."""
    raw_headers, _, rest = record.partition(b"\r\n\r\n")
    headers = message_from_bytes(raw_headers.removeprefix(b"WARC/1.1\r\n"))
    block = rest[: int(headers["Content-Length"])]
    trailer = rest[int(headers["Content-Length"]) :]
    assert trailer == b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


def run_build_derivatives(spark, records):
    records_df = create_dataframe(
        spark,
        [(name, "clash", data) for name, data in records],
        "name string, status string, record binary",
    )
    return build_derivatives(records_df, keep=["name", "status"])


def test_derivatives_reference_response_and_preserve_headers_and_digests(spark):
    digest = sha1(PAGE.encode())
    source = build_response_record(
        PAGE.encode(),
        "Set-Cookie: a\r\nSet-Cookie: b,\r\n c",
        more=f"WARC-Payload-Digest: {digest}\r\n",
    )
    result_df = run_build_derivatives(spark, [("page", source)] * 2)
    assert (result_df.count(), result_df.distinct().count()) == (4, 2)
    (text_headers, text), (meta_headers, meta) = (
        parse_and_validate_record(row[1])
        for row in sorted(set(rows_of(result_df["warc_type", "record"])))
    )
    assert text.decode() == TEXT
    assert (
        meta_headers["WARC-Concurrent-To"]
        == text_headers["WARC-Record-ID"]
        != meta_headers["WARC-Record-ID"]
    )
    for headers in (text_headers, meta_headers):
        assert (
            headers["WARC-Refers-To"] == "<urn:test:1>"
            and headers["WARC-Source-Payload-Digest"] == digest
        )
        assert (headers["WARC-Date"], headers["WARC-Target-URI"]) == (
            "2025-01-02T03:04:05Z",
            "https://pages.invalid/1",
        )
    envelope = json.loads(meta)["Envelope"]
    assert ["WARC-Payload-Digest", digest] in envelope["WARC-Header-Metadata"]
    assert envelope["Payload-Metadata"]["Payload-Digest-Verified"] is True
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]]
    assert http_metadata["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "no>index"}],
        "Links": [
            {"path": "A@/href", "url": "/cake?a=1&b=2", "text": "crème"},
            {"path": "IMG@/src", "url": "cup.png", "text": "A cup"},
        ],
    }


def test_returns_expected_status_and_text_for_each_input(spark):
    gzipped = gzip.compress(PAGE.encode())
    long_text = generate_text(0, 200_000)
    chunked = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        "encoded": (
            build_response_record(
                chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
            ),
            "ok",
            TEXT,
        ),
        "latin": (
            build_response_record(
                PAGE.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
            ),
            "ok",
            TEXT,
        ),
        "odd charset": (
            build_response_record(b"a\xff", "Content-Type: text/html; charset=rot13"),
            "ok",
            "a�",
        ),
        "plain": (
            build_response_record(b"<p> a\r\n\r\nb", "Content-Type: text/plain"),
            "ok",
            "<p> a\r\n\r\nb",
        ),
        "empty": (build_response_record(b""), "ok", ""),
        "long": (build_response_record(f"<p>{long_text}".encode()), "ok", long_text),
        "cut": (build_response_record(b"one two three")[:-10], "truncated", "one two"),
        "altered": (
            build_response_record(b"a", more=f"WARC-Payload-Digest: {sha1(b'b')}\r\n"),
            "digest_mismatch",
            "a",
        ),
        "image": (
            build_response_record(b"\x89PNG", "Content-Type: image/png"),
            "not_text",
            None,
        ),
        "bad gzip": (
            build_response_record(gzipped[:-20], "Content-Encoding: gzip"),
            "undecodable",
            None,
        ),
        "lookup": (
            build_warc_record(b"pages.invalid. IN A 192.0.2.1"),
            "not_http",
            None,
        ),
        "null": (None, "malformed", None),
        "noise": (b"\xff\x00 no record", "malformed", None),
    }
    result_df = run_build_derivatives(
        spark,
        [(name, case[0]) for name, case in cases.items()]
        + [("skipped", build_warc_record(b"GET /", "request"))],
    )
    assert_rows(
        result_df.select("name", "status").distinct(),
        [(name, case[1]) for name, case in cases.items()],
    )
    conversions = rows_of(
        result_df.filter("warc_type = 'conversion'").select("name", "record")
    )
    texts = {
        name: parse_and_validate_record(record)[1].decode()
        for name, record in conversions
    }
    assert texts == {
        name: text for name, (*_, text) in cases.items() if text is not None
    }
    assert run_build_derivatives(spark, []).isEmpty()


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<script>", "<!--", "<p '", "&#9"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 200_000)
    assert time.process_time() - start_time < 5


def test_records_round_trip_through_warc_files(spark, tmp_path):
    records = [
        build_response_record(
            f"WARC/1.0\r\n\r\n{generate_text(n, 50)}".encode(), name=str(n)
        )
        for n in range(20)
    ]
    records_df = create_dataframe(
        spark, [(record,) for record in [*records, None]], "record binary"
    )
    assert write_warc(records_df, str(tmp_path / "out"), bytes_per_file=4000) > 1
    (tmp_path / "out" / "plain.warc").write_bytes(records[0] + records[1][:-30])
    (tmp_path / "out" / "cut.warc.gz").write_bytes(
        gzip.compress(records[2]) + gzip.compress(records[3])[:40]
    )
    (tmp_path / "out" / "notes.txt").write_text("no archive")
    expected = [*records, records[0], records[1][:-30], records[2], None]
    assert_rows(
        read_warc(spark, str(tmp_path / "out")).select("record"),
        [(record,) for record in expected],
    )
