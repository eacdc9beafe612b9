"""Generate metadata (WAT) and plain text (WET) records from crawled WARC responses.

Both records reference the response by ID, target URI and date, and the metadata record links to the
corresponding conversion record. The metadata also preserves all WARC and HTTP headers of the
response in order, along with the declared and computed digests. Record IDs are derived
deterministically from the response, so task retries and reruns write identical bytes.
"""

import json
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civiclake.llm.corpus import extend
from civiclake.llm.html_text import Page
from civiclake.llm.http_body import decode_text, decode_entity_body
from civiclake.llm.warc import (
    MalformedRecord,
    Message,
    parse_content_length,
    digest,
    format_record,
    matches_digest,
)
from civiclake.llm.warc_files import read_archives, write_archives
from civiclake.storage import join_path, stage

_COLUMNS = {
    "response_id": "string",
    "target_uri": "string",
    "payload_digest": "string",
    "digests_match": "boolean",
    "metadata_id": "string",
    "metadata_record": "binary",
    "conversion_id": "string",
    "conversion_record": "binary",
    "text": "string",
    "problem": "string",
}


def _extract_content(
    http: Message, max_inflated_bytes: int | None
) -> tuple[str, dict | None, bool]:
    """Return a response's plain text, HTML metadata (if any) and whether its body is complete."""
    headers = http.by_name()
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        raise MalformedRecord("not_text")
    entity = decode_entity_body(http.body, headers, max_inflated_bytes)
    decoded_text = decode_text(entity.content, content_type)
    if content_type.startswith("text/plain"):
        return decoded_text, None, entity.is_whole
    page = Page(decoded_text)
    return page.text(), {"title": page.title(), "links": page.links()}, entity.is_whole


def _derive_record(record: bytes, max_inflated_bytes: int | None) -> dict:
    """Compute the `_COLUMNS` values for one WARC record."""
    source = Message.parse(record, "WARC")
    fields = source.by_name()
    block = source.body[: parse_content_length(fields)]
    if len(block) < parse_content_length(fields):
        raise MalformedRecord("cut_off")
    if fields.get("warc-type", "").lower() != "response":
        raise MalformedRecord("not_a_response")
    if not (response_id := fields.get("warc-record-id")):
        raise MalformedRecord("no_record_id")
    uri = fields.get("warc-target-uri")
    date = fields.get("warc-date")
    row = {"response_id": response_id, "target_uri": uri}

    def add_record(
        warc_type: str, content_type: str, content: str, *extra_headers: tuple
    ) -> None:
        row[f"{warc_type}_id"] = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type}:{response_id}').urn}>"
        )
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", row[f"{warc_type}_id"]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", response_id),
            *extra_headers,
            ("Content-Type", content_type),
        ]
        row[f"{warc_type}_record"] = format_record(headers, content.encode())

    metadata = {"warc": {"version": source.first_line, "fields": source.fields}}
    digest_checks = {"block": matches_digest(block, fields.get("warc-block-digest"))}
    try:
        http = Message.parse(block, "HTTP")
        row["payload_digest"] = digest(http.body)
        digest_checks["payload"] = matches_digest(
            http.body, fields.get("warc-payload-digest")
        )
        metadata["http"] = {"status_line": http.first_line, "fields": http.fields}
        metadata["payload"] = {
            "length": len(http.body),
            "digest": row["payload_digest"],
        }
        row["text"], metadata["html"], is_complete = _extract_content(
            http, max_inflated_bytes
        )
    except MalformedRecord as error:
        row["problem"] = metadata["problem"] = str(error)
    else:
        if not is_complete:
            row["problem"] = metadata["problem"] = "incomplete_body"
        payload_digest = fields.get("warc-payload-digest", row["payload_digest"])
        add_record(
            "conversion",
            "text/plain; charset=utf-8",
            row["text"],
            (
                "WARC-Truncated",
                fields.get("warc-truncated", None if is_complete else "unspecified"),
            ),
            ("WARC-Source-Block-Digest", fields.get("warc-block-digest")),
            ("WARC-Source-Payload-Digest", payload_digest),
        )
    check_results = [result for result in digest_checks.values() if result is not None]
    row["digests_match"] = all(check_results) if check_results else None
    metadata_json = json.dumps(metadata | {"digests_match": digest_checks})
    concurrent_to_header = ("WARC-Concurrent-To", row.get("conversion_id"))
    add_record("metadata", "application/json", metadata_json, concurrent_to_header)
    return row


def _derive_batch(records: pa.Array, max_inflated_bytes: int | None) -> dict:
    rows = []
    for record in records.to_pylist():
        try:
            rows.append(_derive_record(record or b"", max_inflated_bytes))
        except MalformedRecord as error:
            rows.append({"problem": str(error)})
    return {name: [row.get(name) for row in rows] for name in _COLUMNS}


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int | None = None
) -> DataFrame:
    """Add a `metadata_record` and `conversion_record` for each WARC `record`, without a shuffle.

    Also adds their IDs, `response_id`, `target_uri`, `payload_digest`, `text` and `digests_match`.
    The latter reports whether the response's declared digests are valid, or null if it has none.

    No rows are dropped; errors are reported in `problem`. Null, malformed and non-response records
    produce neither derivative. A response with no extractable text produces only metadata. A
    truncated body is reported as `incomplete_body`, and its partial text is kept and marked as
    truncated. An empty page produces empty text. There is no size limit unless `max_inflated_bytes`
    is set to guard against decompression bombs. Duplicate records produce identical derivatives.
    Empty input returns an empty DataFrame. Other columns are preserved.
    """
    fields = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    derive = partial(_derive_batch, max_inflated_bytes=max_inflated_bytes)
    return extend(records, "record", derive, fields)


def convert_archives(
    spark: SparkSession,
    warc_dir: str,
    output_dir: str,
    max_inflated_bytes: int | None = None,
) -> DataFrame:
    """Convert WARC files into `wat` and `wet` output directories and return a per-record report."""
    warc_records = read_archives(spark, warc_dir)
    derived = stage(
        build_derivatives(warc_records, max_inflated_bytes).drop("record", "text")
    )
    for file_type, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        records = derived.select(column).toDF("record")
        write_archives(
            records, join_path(output_dir, file_type), f"warc.{file_type}.gz"
        )
    return derived.drop("metadata_record", "conversion_record")
