"""Extract the text, title and links from a fetched web page."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

# Elements that begin a new line of text.
BLOCK_ELEMENTS = """
    address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main
    nav ol p pre section table td th title tr ul""".split()

# A page that decompresses to more than this is treated as a decompression bomb.
MAX_INFLATED_BYTES = 256 << 20

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_NON_RENDERED_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template)(?=[\s>]).*?(?:</\1\s*>|\Z)",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(BLOCK_ELEMENTS)})(?=[\s/>]){_ATTRIBUTES}>", re.I
)
_ANY_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}>")
_METADATA_TAG = re.compile(
    rf"<(a|img|link|meta|title)(?=[\s/>])({_ATTRIBUTES})>([^<]*)", re.I
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while (header := _CHUNK_SIZE.match(body, position)) and (
        size := int(header[1], 16)
    ):
        chunks.append(body[header.end() : header.end() + size])
        position = min(header.end() + size, len(body))
    # Some crawlers store the decoded body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or header else body


def decode_http_body(body: bytes, headers: dict[str, str]) -> bytes | None:
    """Decode the transfer and content encodings of an HTTP body. Return None if decoding fails."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if headers.get("content-encoding", "").lower() in ("", "identity"):
        return body
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        return content if decompressor.eof else None
    return None


def decode_text(content: bytes, content_type: str) -> str:
    """Decode content using the charset from its BOM, Content-Type or first 1024 bytes, falling back to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode() + b" " + content[:1024])
    if charset_match and not content.startswith(codecs.BOM_UTF8):
        try:
            return (
                content.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, ValueError):
            pass
    return content.decode("utf-8-sig", "replace")


def _clean_text(text: str) -> str:
    try:
        return " ".join(html.unescape(text).split())
    except ValueError:
        return " ".join(text.split())


def parse_page(markup: str) -> Page:
    """Parse HTML into its visible text (one line per block element), title, meta tags and links."""
    markup = _NON_RENDERED_MARKUP.sub("", markup).replace("\n", " ")
    title, metas, links = None, [], []
    for tag, raw_attributes, tag_text in _METADATA_TAG.findall(markup):
        tag = tag.lower()
        attributes = {
            key.lower(): _clean_text("".join(value))
            for key, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        url_attribute = "src" if tag == "img" else "href"
        if tag == "title":
            title = title or _clean_text(tag_text)
        elif tag == "meta":
            metas.append(attributes)
        elif url_attribute in attributes:
            link_text = (
                _clean_text(tag_text) if tag == "a" else attributes.get("alt", "")
            )
            links.append(
                {
                    "path": f"{tag.upper()}@/{url_attribute}",
                    "url": attributes[url_attribute],
                    "text": link_text,
                }
            )
    lines = _ANY_TAG.sub("", _BLOCK_TAG.sub("\n", markup)).split("\n")
    return Page(
        "\n".join(filter(None, map(_clean_text, filter(None, lines)))),
        title,
        metas,
        links,
    )
