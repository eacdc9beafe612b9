"""Parsing, serialization and digest verification for WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class MalformedRecord(ValueError):
    """Raised for an invalid record. The message is a short reason code."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, split into its start line, header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> "Message":
        """Parse a message that starts with `protocol`, unfolding multiline headers."""
        separator = (
            _BLANK_LINE.search(data)
            if data.startswith(f"{protocol}/".encode())
            else None
        )
        if not separator:
            raise MalformedRecord(f"not_{protocol.lower()}")
        try:
            header = data[: separator.start()].decode()
        except UnicodeDecodeError:
            header = data[: separator.start()].decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", header).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, data[separator.end() :])

    def by_name(self) -> dict[str, str]:
        """Map each lowercased header name to its first value."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_content_length(fields: dict[str, str]) -> int:
    """Return the Content-Length value, raising `MalformedRecord` if it is missing or invalid."""
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecord("no_length")
    return int(length)


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, adding block digest and length headers and omitting None values."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        f"{name}: {value}".replace("\r", " ")
        for name, value in fields
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), RECORD_END, block, RECORD_END]
    )


def digest(data: bytes) -> str:
    """Compute the conventional WARC digest: Base32-encoded SHA-1 with a `sha1:` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, expected: str | None) -> bool | None:
    """Verify a labelled Base32 or hex digest. Return None if it is missing or unsupported."""
    label, _, value = (expected or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or (
        value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )
