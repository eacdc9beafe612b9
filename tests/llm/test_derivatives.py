"""Test WARC derivatives. All records and pages are synthetic, and some are deliberately corrupt."""

import base64
import email
import gzip
import hashlib
import json
import random
import time
from html.parser import HTMLParser

import pytest

from civiclake.llm.derivatives import (
    _derive_record,
    build_derivatives,
    convert_archives,
)
from civiclake.llm.html_text import Page
from civiclake.llm.warc import Message, digest, format_record, matches_digest
from civiclake.llm.warc_files import read_archives, write_archives
from tests.llm import corpora
from tests.support import make_df, sort_rows, collect_sorted

DATE = "2026-01-05T02:00:00Z"
PAGE = b"<title>A &amp; B</title><p>One <a href='/x?a&amp;b'>li</a>nk<br>two"


def make_response_record(
    payload: bytes, *headers: str, name: str = "1", claimed: str | None = None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": "http://example.org/è",
        "WARC-Payload-Digest": claimed or digest(payload),
    }
    return format_record(fields.items(), block)


def derive(spark, *records) -> list:
    df = corpora.with_colliding_columns(
        make_df(spark, "id int, record binary", enumerate(records))
    )
    return sorted(build_derivatives(df.withColumn("text", df.id)).collect())


def parse_and_verify_record(record: bytes) -> tuple[dict, bytes]:
    """Return a record's fields and block after checking its length, terminator and digest."""
    message = Message.parse(record, "WARC")
    fields = message.by_name()
    block = message.body.removesuffix(b"\r\n\r\n")
    assert int(fields["content-length"]) == len(block) == len(message.body) - 4
    assert matches_digest(block, fields["warc-block-digest"])
    return fields, block


def test_derivatives_reference_response_and_preserve_headers_and_digests(spark):
    source = make_response_record(
        PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b\r\n c"
    )
    (row,) = derive(spark, source)
    metadata_fields, metadata_json = parse_and_verify_record(row.metadata_record)
    conversion_fields, text = parse_and_verify_record(row.conversion_record)
    assert text.decode() == row.text == "A & B\nOne link\ntwo"
    for fields, record_type in (
        (metadata_fields, "metadata"),
        (conversion_fields, "conversion"),
    ):
        assert (fields["warc-type"], fields["warc-record-id"]) == (
            record_type,
            row[f"{record_type}_id"],
        )
        assert (fields["warc-refers-to"], fields["warc-date"]) == ("<urn:test:1>", DATE)
        assert fields["warc-target-uri"] == "http://example.org/è"
    assert metadata_fields["warc-concurrent-to"] == row.conversion_id != row.metadata_id
    assert (
        conversion_fields["warc-source-payload-digest"]
        == row.payload_digest
        == digest(PAGE)
    )

    metadata = json.loads(metadata_json)
    assert (
        list(map(tuple, metadata["warc"]["fields"]))
        == Message.parse(source, "WARC").fields
    )
    assert metadata["http"]["fields"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b c"],
    ]
    assert metadata["html"] == {
        "title": "A & B",
        "links": [{"tag": "a", "url": "/x?a&b"}],
    }
    assert row.digests_match and all(
        row[name] == "mine" for name in corpora.COLLIDING_COLUMNS
    )


def test_digests_use_standard_format():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    declared_digests = [
        "SHA-1:DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
        "sha1:A",
        "crc:0",
        None,
    ]
    assert [matches_digest(b"", declared) for declared in declared_digests] == [
        True,
        False,
        None,
        None,
    ]


def test_decodes_transfer_content_and_character_encodings(spark):
    compressed = gzip.compress("<p>caffè".encode())
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    rows = derive(
        spark,
        make_response_record(
            chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            "<p>caffè".encode(), "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            b"caff\xe8", "Content-Type: text/plain; charset=ISO-8859-1"
        ),
        make_response_record(
            b"<meta charset='cp1252'>caff\xe8", "Content-Type: text/html; charset=rot13"
        ),
        make_response_record("caffè".encode("utf-16")),
    )
    assert [row.text for row in rows] == ["caffè"] * 5


def test_edge_case_rows_are_retained_with_failure_reason(spark):
    long_record = make_response_record(b"<p>word " * 300_000 + b"end")
    cases = [
        (None, "not_warc", False),
        (b"", "not_warc", False),
        (make_response_record(PAGE)[:-9], "cut_off", False),
        (b"WARC/1.0\r\nContent-Length: x\r\n\r\n", "no_length", False),
        (format_record([("WARC-Type", "request")], b""), "not_a_response", False),
        (make_response_record(b"\x89PNG", "Content-Type: image/png"), "not_text", True),
        (
            make_response_record(b"?", "Content-Encoding: br"),
            "unsupported_encoding",
            True,
        ),
        (make_response_record(b"", claimed="sha1:WRONG"), None, True),
        (long_record, None, True),
        (long_record, None, True),
    ]
    rows = derive(spark, *(record for record, *_ in cases))
    assert [(row.problem, bool(row.metadata_record)) for row in rows] == [
        case[1:] for case in cases
    ]
    assert all(bool(row.conversion_record) == (row.problem is None) for row in rows)
    empty, first, duplicate = rows[-3:]
    assert (empty.text, empty.digests_match) == ("", False)
    assert first.text == "word\n" * 299_999 + "word end" and first[1:] == duplicate[1:]
    assert derive(spark) == []


@pytest.mark.parametrize(
    "html, text",
    [
        ('<script>x="</p>"</script><style>p{}</style>a<!-- <p> -->b', "ab"),
        ('<p title="1 > 0">1 < 2 &lt;p&gt;\n  and<LI>on', "1 < 2 <p> and\non"),
        ("kept<script>never closed", "kept"),
        ("<p class=it's>text", "text"),
        ("<style-guide>a</style-guide>b", "ab"),
        ('a<img alt="a <script> tag">b<input value="<!--">c', "abc"),
        ('a<script src="a.js"/>b', "ab"),
        pytest.param(f"&#{'0' * 5000}65;", "A", id="leading zeros"),
        pytest.param(
            f"&#{'9' * 5000};&#xD800;", "\N{REPLACEMENT CHARACTER}" * 2, id="bad codes"
        ),
    ],
)
def test_extracts_visible_text(html, text):
    assert Page(html).text() == text


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a href="', "<title", "< ", "&"]
)
def test_unclosed_markup_does_not_take_quadratic_time(opening):
    start_time = time.process_time()
    page = Page(opening * 200_000)
    assert len(page.links()) <= 1 and not page.title() and page.text() is not None
    assert time.process_time() - start_time < 10


def test_archive_conversion_continues_after_corrupt_records(spark, tmp_path):
    first, second, third = (
        make_response_record(b"WARC/1.1\r\n\r\n" + PAGE, name=name) for name in "123"
    )
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc").write_bytes(first + b"junk\n\nmore\n" + second)
    (crawl_dir / "b.warc.gz").write_bytes(
        gzip.compress(third) + gzip.compress(first)[:-40]
    )
    (crawl_dir / "notes.txt").write_bytes(first)

    report = convert_archives(spark, crawl_dir, tmp_path / "out")
    assert collect_sorted(report, "path", "response_id", "problem") == [
        ("a.warc", "<urn:test:1>", None),
        ("a.warc", "<urn:test:2>", None),
        ("a.warc", None, "not_warc"),
        ("b.warc.gz", "<urn:test:3>", None),
        ("b.warc.gz", None, "cut_off"),
    ]
    expected = derive(spark, first, second, third)
    for folder, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        stored = collect_sorted(
            read_archives(spark, tmp_path / "out" / folder), "record"
        )
        assert stored == sort_rows((row[column],) for row in expected)
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, "record binary", []), crawl_dir)


def test_body_is_fully_decoded_or_flagged_as_truncated(spark):
    text = corpora.generate_text(1, 5000)
    body = text.encode()
    compressed = gzip.compress(text.encode())
    gzip_header = "Content-Encoding: gzip"
    chunked_header = "Transfer-Encoding: chunked"
    complete = {
        make_response_record(
            gzip.compress(body[:99]) + gzip.compress(body[99:]), gzip_header
        ): text,
        make_response_record(
            b"Dear reader\r\n" + body, chunked_header
        ): f"Dear reader {text}",
        make_response_record(b"12\r\n" + body, chunked_header): f"12 {text}",
        make_response_record(b"0\r\n\r\n" + body, chunked_header): f"0 {text}",
        make_response_record(b"2024\nwas a year", chunked_header): "2024 was a year",
        make_response_record(b"<!--%b--><meta charset=cp1252>\xe8" % body): "è",
    }
    truncated = [
        make_response_record(compressed[: len(compressed) // 2], gzip_header),
        make_response_record(b"%x\r\n%b" % (len(body), body[:-9]), chunked_header),
        make_response_record(b"63\r\n%b\r\n" % body[:99], chunked_header),
        make_response_record(body[:-9], f"Content-Length: {len(body)}"),
    ]
    rows = derive(spark, *truncated, *complete)
    assert [(row.text, row.problem) for row in rows[4:]] == [
        (expected, None) for expected in complete.values()
    ]
    for row in rows[:4]:
        assert (
            row.problem == "incomplete_body" and row.text and text.startswith(row.text)
        )
        assert (
            parse_and_verify_record(row.conversion_record)[0]["warc-truncated"]
            == "unspecified"
        )


def test_decompressed_size_is_unbounded_unless_limit_is_set():
    gzip_member = gzip.compress(b"word" * (1 << 18))
    record = make_response_record(
        gzip_member * 257, "Content-Type: text/plain", "Content-Encoding: gzip"
    )
    assert len(_derive_record(record, None)["text"]) == 257 << 20
    assert _derive_record(record, 1 << 20)["problem"] == "inflates_too_far"


class ReferenceHTMLParser(HTMLParser):
    """Extract text with the standard library parser. Handles only the tags in generated pages."""

    text, hidden = "", False

    def handle_starttag(self, tag, attributes):
        self.hidden = tag in ("script", "style")
        self.text += "\n" * (tag in ("p", "br", "li"))

    def handle_endtag(self, tag):
        self.handle_starttag(tag, [])
        self.hidden = False

    def handle_data(self, data):
        self.text += "" if self.hidden else data.replace("\n", " ")


def test_generated_pages_match_stdlib_parsers(spark):
    fragments = [
        *"word è 1<2 > &amp; &#233; &lt;p&gt; <p> </p> <BR/> <li> <b> </b> <style-guide>".split(),
        *(
            " ",
            "\n",
            "<!-- <p> ' -->",
            "<!DOCTYPE html>",
            '<script src="a.js"/>',
            "<a href=x>",
        ),
        *('<img alt="a <script> tag">', "<input value='<!--'>", '<p title="1 > 0">'),
        *('<script>if (a<b) "</p>"</script>', "<STYLE media='>'>p > b {}</style >"),
    ]
    pages = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(300)
    ]
    rows = derive(
        spark,
        *(
            make_response_record(page.encode(), name=str(i))
            for i, page in enumerate(pages)
        ),
    )
    for i, (page, row) in enumerate(zip(pages, rows, strict=True)):
        parser = ReferenceHTMLParser()
        parser.feed(page)
        parser.close()
        lines = (" ".join(line.split()) for line in parser.text.split("\n"))
        expected = "\n".join(filter(None, lines)).encode()
        message = bytes(row.conversion_record).removeprefix(b"WARC/1.1\r\n")
        record = email.message_from_bytes(message)
        sha1 = base64.b32encode(hashlib.sha1(expected).digest()).decode()
        assert record.get_payload(decode=True) == expected + b"\r\n\r\n"
        assert record["Content-Length"] == str(len(expected))
        assert record["WARC-Block-Digest"] == f"sha1:{sha1}"
        assert record["WARC-Refers-To"] == f"<urn:test:{i}>"
