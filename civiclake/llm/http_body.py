"""Decode HTTP response bodies: chunked transfer encoding, compression and charset.

Crawlers often dechunk and decompress a body but leave its headers, so a header is trusted only if
the body is consistent with it. No data is dropped silently: incomplete bodies are flagged.
"""

import codecs
import re
import zlib
from typing import NamedTuple

from civiclake.llm.warc import MalformedRecord

_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*+(?:;[^\r\n]*+)?(\r?\n)")
_GZIP_MAGIC = b"\x1f\x8b"
_INFLATE_STEP = 1 << 14
_CHARSET = rb"""charset\s*+=\s*+["']?([\w.:-]+)"""
_CHARSET_IN_HEADER = re.compile(_CHARSET)
_CHARSET_IN_PAGE = re.compile(rb"(?i)<meta\s[^<>]*?" + _CHARSET)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Body(NamedTuple):
    """The readable content of a response body and whether it is complete."""

    content: bytes
    is_whole: bool


def _decode_chunked(payload: bytes) -> Body:
    """Decode a chunked payload. If the first chunk does not parse, treat it as not chunked."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(payload, offset):
        end = header.end() + int(header[1], 16)
        line_end = header[2]
        if end == header.end() and (chunks or not payload[end:].strip()):
            return Body(b"".join(chunks), True)
        is_framed = end > header.end() and payload.startswith(line_end, end)
        is_truncated = line_end == b"\r\n" and end + len(line_end) > len(payload)
        if not (chunks or is_framed or is_truncated):
            break
        chunks.append(payload[header.end() : end])
        offset = end + len(line_end) if is_framed else len(payload)
    return Body(b"".join(chunks), False) if chunks else Body(payload, True)


def _decompress(compressed: bytes, max_bytes: int | None) -> Body:
    """Incrementally decompress deflate or gzip data, including multi-member gzip streams."""
    has_header = compressed.startswith((_GZIP_MAGIC, b"\x78"))
    content, offset = bytearray(), 0
    while not offset or compressed.startswith(_GZIP_MAGIC, offset):
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        while not decompressor.eof:
            if not (chunk := compressed[offset : offset + _INFLATE_STEP]):
                return Body(content, False)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise MalformedRecord("broken_encoding") from error
            offset += len(chunk) - len(decompressor.unused_data)
            if max_bytes is not None and len(content) > max_bytes:
                raise MalformedRecord("inflates_too_far")
    return Body(content, not compressed[offset:].strip(b"\0\r\n "))


def decode_entity_body(
    payload: bytes, headers: dict[str, str], max_inflated_bytes: int | None
) -> Body:
    """Decode the transfer and content encodings to recover the original body."""
    encoding = headers.get("content-encoding", "").lower().removeprefix("x-")
    is_uncompressed = encoding in ("", "identity")
    content_length = headers.get("content-length", "")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(payload)
    else:
        expected_length = (
            int(content_length)
            if is_uncompressed and re.fullmatch("[0-9]{1,18}", content_length)
            else 0
        )
        body = Body(payload, len(payload) >= expected_length)
    if (
        is_uncompressed
        or not payload
        or encoding == "gzip"
        and not body.content.startswith(_GZIP_MAGIC)
    ):
        return body
    if encoding not in ("gzip", "deflate"):
        raise MalformedRecord("unsupported_encoding")
    return _decompress(body.content, max_inflated_bytes)


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, Content-Type charset or meta charset, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_sources = (_CHARSET_IN_HEADER, content_type.encode()), (
        _CHARSET_IN_PAGE,
        body,
    )
    matches = (pattern.search(source) for pattern, source in charset_sources)
    for charset in bom_charsets or (match[1].decode() for match in matches if match):
        try:
            text = body.decode(charset, "replace")
            text.encode()
            return text
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")
