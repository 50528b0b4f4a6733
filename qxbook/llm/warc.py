"""Derive linked metadata and plain-text records from WARC response records."""

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from qxbook.llm.markup import Element, decode_references, parse, extract_visible_text
from qxbook.llm.texts import Batches, slice_batches
from qxbook.llm.warc_format import (
    RECORD_END,
    Message,
    build_record,
    verify_digest,
    compute_digest,
    decode_body,
    payload_digest_holds,
    split_records,
)

_METADATA_COLUMNS = "warc_type record_id refers_to target_uri source_digest block_digest problem".split()
_DERIVED_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _METADATA_COLUMNS), ("record", pa.binary())]
)

_STATUS_LINE_RE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
    "script": "src",
}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_BATCH_BYTES = 1 << 24


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata and a conversion record from each response in the binary ``record`` column.

    The metadata record is JSON containing the source's WARC and HTTP headers, digest verification
    results, and the page title and links. The conversion record contains all visible text of an
    HTML or plain-text body. Both reference the source in ``WARC-Refers-To`` and copy its date,
    target URI and digests. Record IDs are derived from the source bytes, so reruns are idempotent.

    Returns ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``source_digest`` (of the
    payload), ``block_digest``, ``problem`` and the full ``record``. Requires no shuffle.

    Non-response WARC records are skipped. Every other input yields a metadata record. If there is
    no conversion, ``problem`` gives the reason: not_warc (including null and empty values),
    truncated, not_http, digest_mismatch, not_text or undecodable. An empty page yields an empty
    conversion, text is never truncated, and duplicate rows yield duplicate records. Empty input
    returns an empty DataFrame.
    """

    def derive_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "record"):
            rows = [
                row
                for source in batch["record"].to_pylist()
                for row in _derive_from_response(source or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)

    return records.select(F.col("record").cast("binary")).mapInArrow(
        derive_batches, from_arrow_schema(_DERIVED_SCHEMA)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per ``record``.

    Each file is loaded into a single task's memory as stored, which Spark limits to 2 GB. A corrupt
    gzip stream fails the job.
    """

    def split_files(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            is_gzipped = content.startswith(b"\x1f\x8b")
            for record in split_records(gzip.open(stream) if is_gzipped else stream):
                buffer.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(split_files, "record binary")


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition."""
    # The text writer copies bytes verbatim. Strip the record terminator, as lineSep adds it back.
    body = F.expr(
        f"string(substring(record, 1, octet_length(record) - {len(RECORD_END)}))"
    )
    output_df = records.where("record IS NOT NULL").select(body)
    output_df.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def _derive_from_response(source: bytes) -> Iterator[dict]:
    record = Message.parse(source)
    is_warc = record.first_line.startswith("WARC/")
    fields = record.fields() if is_warc else {}
    if is_warc and fields.get("warc-type", "").lower() != "response":
        return
    metadata, text = (
        _parse_response(record, fields) if is_warc else ({"problem": "not_warc"}, None)
    )
    source_hash = hashlib.sha1(source).hexdigest()
    refers_to, target_uri, date = map(
        fields.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    blocks = {
        "metadata": ("application/json", json.dumps(metadata, separators=(",", ":")))
    }
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type}:{source_hash}').urn}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, content) in blocks.items():
        digest = compute_digest(block := content.encode(errors="replace"))
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", date or _UNKNOWN_DATE),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", refers_to),
            (
                "WARC-Concurrent-To",
                record_ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Source-Block-Digest", fields.get("warc-block-digest")),
            ("WARC-Source-Payload-Digest", fields.get("warc-payload-digest")),
            ("WARC-Block-Digest", digest),
            ("Content-Type", content_type),
        ]
        values = (
            warc_type,
            record_ids[warc_type],
            refers_to,
            target_uri,
            fields.get("warc-payload-digest"),
            digest,
        )
        yield dict(
            zip(
                _DERIVED_SCHEMA.names,
                (*values, metadata.get("problem"), build_record(headers, block)),
            )
        )


def _parse_response(record: Message, fields: dict[str, str]) -> tuple[dict, str | None]:
    """Return a response's metadata and its text, or None if no text can be extracted."""
    metadata = {"warc_version": record.first_line, "warc_headers": record.headers}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length) or int(length) > len(record.body):
        return metadata | {"problem": "truncated"}, None
    response = Message.parse(block := record.body[: int(length)])
    if not (status_match := _STATUS_LINE_RE.match(response.first_line)):
        return metadata | {"problem": "not_http"}, None
    block_digest, payload_digest = map(
        fields.get, ("warc-block-digest", "warc-payload-digest")
    )
    digest_checks = {
        "block_digest_holds": verify_digest(block_digest, block),
        "payload_digest_holds": payload_digest_holds(payload_digest, response),
    }
    metadata |= {
        "http_status": int(status_match[1]),
        "http_headers": response.headers,
        **digest_checks,
    }
    media_type = (
        response.fields().get("content-type", "").partition(";")[0].strip().lower()
    )
    if False in digest_checks.values():
        return metadata | {"problem": "digest_mismatch"}, None
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return metadata | {"problem": "not_text"}, None
    try:
        text = decode_body(response)
    except ValueError:
        return metadata | {"problem": "undecodable"}, None
    if media_type == "text/plain":
        return metadata, text
    elements = parse(text)
    return metadata | _extract_title_and_links(elements), extract_visible_text(
        elements[:1]
    )


def _extract_title_and_links(elements: list[Element]) -> dict:
    title, links = None, []
    for element in elements:
        if element.tag == "title" and title is None:
            title = " ".join(decode_references(*element.children).split())
        elif element.tag in _LINK_ATTRIBUTES:
            if url := element.attributes().get(_LINK_ATTRIBUTES[element.tag]):
                links.append({"tag": element.tag, "url": url})
    return {"title": title, "links": links}
