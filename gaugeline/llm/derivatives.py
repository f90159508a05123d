"""Derive a metadata record and a plain-text conversion record from each WARC response.

Both reference the response in `WARC-Refers-To`, and the metadata record references the conversion record in
`WARC-Concurrent-To`. The metadata is a JSON envelope containing all WARC and HTTP headers (including repeated ones),
the declared digests and their verification results, and the page title and links. Record ids are derived
deterministically from the response, so task retries produce byte-identical output.
"""

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.warc import Message, digest_matches, render_record, sha1_label
from gaugeline.llm.web_pages import Page, decode_http_body, decode_text, parse_page
from gaugeline.operators.frames import map_rows

_COLUMNS = {
    "warc_type": "string",
    "status": "string",
    "record_id": "string",
    "refers_to": "string",
    "concurrent_to": "string",
    "target_uri": "string",
    "source_payload_digest": "string",
    "block_digest": "string",
    "content_length": "bigint",
    "record": "binary",
}
_MALFORMED_ROW = (None, "malformed", *[None] * (len(_COLUMNS) - 2))
_MARKUP_TYPES = ("", "text/html", "application/xhtml+xml")


def _parse_http_page(http: Message) -> tuple[str, Page | None]:
    """Parse an HTTP response into (status, page). The page is None if text cannot be extracted."""
    if not http.first_line.startswith("HTTP/"):
        return "not_http", None
    headers = http.lookup()
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_MARKUP_TYPES, "text/plain"):
        return "not_text", None
    content = decode_http_body(http.body, headers)
    if content is None:
        return "undecodable", None
    text = decode_text(content, content_type)
    return "ok", (
        parse_page(text) if media_type in _MARKUP_TYPES else Page(text, None, [], [])
    )


def _derive_records(record: bytes | None) -> Iterator[tuple]:
    source = Message.parse(record or b"")
    source_headers = source.lookup()
    source_id = source_headers.get("warc-record-id")
    length = source_headers.get("content-length", "")
    if not (
        source.first_line.startswith("WARC/")
        and source_id
        and length.isdecimal()
        and len(length) < 19
    ):
        yield _MALFORMED_ROW
        return
    if source_headers.get("warc-type", "").lower() != "response":
        return

    block = source.body[: int(length)]
    http = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    status, page = _parse_http_page(http)
    payload_digest = source_headers.get("warc-payload-digest") or sha1_label(http.body)
    digest_checks = {
        "Block-Digest-Verified": digest_matches(
            source_headers.get("warc-block-digest"), block
        ),
        "Payload-Digest-Verified": digest_matches(
            source_headers.get("warc-payload-digest"), http.body
        ),
    }
    if len(block) < int(length):
        status = "truncated"
    elif False in digest_checks.values():
        status = "digest_mismatch"
    response = {
        "Status-Line": http.first_line,
        "Headers": http.headers,
        "Entity-Length": len(http.body),
    }
    if page:
        response["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
    payload = {
        "Payload-Digest": payload_digest,
        **digest_checks,
        "HTTP-Response-Metadata": response,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.headers,
        "Payload-Metadata": payload,
    }

    def make_record_id(warc_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {payload_digest} {warc_type}').urn}>"

    def build_row(
        warc_type: str, content_type: str, content: bytes, concurrent_to: str | None
    ) -> tuple:
        record_id = make_record_id(warc_type)
        uri = source_headers.get("warc-target-uri")
        digest = sha1_label(content)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": source_headers.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Source-Block-Digest": source_headers.get("warc-block-digest"),
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": content_type,
        }
        encoded = render_record(headers, content)
        return (
            warc_type,
            status,
            record_id,
            source_id,
            concurrent_to,
            uri,
            payload_digest,
            digest,
            len(content),
            encoded,
        )

    metadata = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    ).encode()
    yield build_row(
        "metadata",
        "application/json",
        metadata,
        make_record_id("conversion") if page else None,
    )
    if page:
        yield build_row(
            "conversion", "text/plain; charset=utf-8", page.text.encode(), None
        )


def build_derivatives(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per derived `record`, with the `keep` input columns followed by its main headers as columns.

    Records are converted within their input partitions, without a shuffle. `status` reports the outcome:

    - `ok`, `truncated`, `digest_mismatch`: both records are built from the available page content.
    - `not_http`, `not_text`, `undecodable`: no text can be extracted, so only the metadata record is built.
    - `malformed`: the input is null or is not a WARC record with an id and length. Emits one row with a null record.

    Non-response records are skipped, and duplicate responses produce duplicate rows. An empty page produces an
    empty conversion record. If a `keep` column has the same name as an output column, the output column replaces it.
    """
    passthrough_cols = [name for name in keep if name.lower() not in _COLUMNS]
    input_df = records.select(
        *(F.col(f"`{name}`") for name in passthrough_cols), "record"
    )
    fields = [*input_df.dtypes[:-1], *_COLUMNS.items()]

    def convert_rows(rows):
        return (
            (*passthrough, *derived)
            for *passthrough, record in rows
            for derived in _derive_records(record)
        )

    return map_rows(
        input_df, convert_rows, ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
    )
