"""Test derived WARC records. All responses, including the malformed ones, are synthetic."""

import base64
import email
import gzip
import hashlib
import json

import pytest

from qxbook.llm.warc import derive_records, read_records, write_records
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

PAGE_HTML = '<title>A &amp; B</title><nav><a href="/x?a&amp;b">menu</a></nav><p>café<script>no</script>'
HTML_CONTENT_TYPE = "Content-Type: text/html"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_response(
    name, body, *http_headers, kind="response", status="HTTP/1.1 200 OK"
):
    block = "\r\n".join([status, *http_headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nwarc-target-uri: http://a.example/{name}\r\n"
        f"X-Note: folded\r\n\tline\r\nWARC-Payload-Digest: {sha1_digest(body)}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
        f"Content-Length: {len(block)}"
    )
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame([(record,) for record in records], "record binary")
    )


def opened(row):
    """Parse a derived record into its headers and block, asserting that it is well formed."""
    raw_headers, _, rest = row["record"].partition(b"\r\n\r\n")
    headers = email.message_from_bytes(raw_headers.removeprefix(b"WARC/1.1\r\n"))
    block = rest.removesuffix(b"\r\n\r\n")
    assert int(headers["Content-Length"]) == len(block) == len(rest) - 4
    assert headers["WARC-Block-Digest"] == sha1_digest(block) == row["block_digest"]
    return headers, block


def test_derived_records_reference_source_and_preserve_its_headers(spark):
    source = make_warc_response(
        "a", PAGE_HTML.encode(), HTML_CONTENT_TYPE, "Set-Cookie: a=1", "Set-Cookie: b=2"
    )
    derived_df = derive_records(
        make_records_df(
            spark, [source, make_warc_response("b", b"", kind="request"), source]
        )
    )
    assert "Exchange" not in get_physical_plan(derived_df)
    rows = collect_dicts(derived_df)
    assert rows[:2] == rows[2:]
    (metadata_headers, metadata), (conversion_headers, text) = map(opened, rows[:2])
    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_headers["WARC-Concurrent-To"] == conversion_headers["WARC-Record-ID"]
    )
    assert metadata_headers["WARC-Record-ID"] != conversion_headers["WARC-Record-ID"]
    for headers in (metadata_headers, conversion_headers):
        assert headers["WARC-Refers-To"] == "<urn:test:a>"
        assert headers["WARC-Target-URI"] == "http://a.example/a"
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1_digest(PAGE_HTML.encode())
    assert text.decode() == "menu\ncafé"
    metadata = json.loads(metadata)
    assert (
        len(metadata["warc_headers"]) == 8
        and ["X-Note", "folded line"] in metadata["warc_headers"]
    )
    assert metadata["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert metadata["block_digest_holds"] and metadata["payload_digest_holds"]
    assert (metadata["title"], metadata["links"]) == (
        "A & B",
        [{"tag": "a", "url": "/x?a&b"}],
    )


def test_decodes_transfer_content_and_character_encodings(spark):
    gzipped = gzip.compress("<p>café".encode())
    long_text = generate_text(1, 200_000)
    chunked_body = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    sources = [
        make_warc_response(
            0,
            chunked_body,
            HTML_CONTENT_TYPE,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        make_warc_response(
            1, "café".encode("latin-1"), "Content-Type: text/plain; charset=ISO-8859-1"
        ),
        make_warc_response(2, "<meta charset='cp1252'>café".encode("cp1252")),
        make_warc_response(3, "café".encode("utf-16"), HTML_CONTENT_TYPE),
        make_warc_response(
            4, "café".encode(), f"{HTML_CONTENT_TYPE}; charset=unheard-of"
        ),
        make_warc_response(5, b"", HTML_CONTENT_TYPE),
        make_warc_response(6, long_text.encode(), HTML_CONTENT_TYPE),
    ]
    rows = collect_dicts(
        derive_records(make_records_df(spark, sources)).where(
            "warc_type = 'conversion'"
        )
    )
    assert [opened(row)[1].decode() for row in rows] == [*["café"] * 5, "", long_text]


def test_accepts_digest_of_raw_or_dechunked_payload(spark):
    chunked_body = b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    source = make_warc_response(
        1, chunked_body, HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"
    )
    digests = [
        sha1_digest(payload).encode() for payload in (chunked_body, b"abc", b"abd")
    ]
    derived_df = derive_records(
        make_records_df(
            spark, [source.replace(digests[0], digest) for digest in digests]
        )
    )
    problems = [
        row["problem"]
        for row in collect_dicts(derived_df.where("warc_type = 'metadata'"))
    ]
    assert problems == [None, None, "digest_mismatch"]


def test_invalid_response_yields_only_metadata_with_problem_code(spark):
    cases = [
        (None, "not_warc"),
        (b"", "not_warc"),
        (b"\xff\xfe rubbish", "not_warc"),
        (make_warc_response(1, b"<p>cut short", HTML_CONTENT_TYPE)[:-9], "truncated"),
        (make_warc_response(2, b"", status="20240506 a.example A"), "not_http"),
        (
            make_warc_response(3, b"<p>good", HTML_CONTENT_TYPE).replace(
                b"good", b"evil"
            ),
            "digest_mismatch",
        ),
        (make_warc_response(4, b"\x89PNG", "Content-Type: image/png"), "not_text"),
        (
            make_warc_response(
                5, b"plain", HTML_CONTENT_TYPE, "Content-Encoding: gzip"
            ),
            "undecodable",
        ),
        (
            make_warc_response(
                6, b"ff\r\nshort", HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"
            ),
            "undecodable",
        ),
    ]
    rows = collect_dicts(derive_records(make_records_df(spark, dict(cases))))
    actual = [
        (row["warc_type"], row["problem"], json.loads(opened(row)[1])["problem"])
        for row in rows
    ]
    assert actual == [("metadata", problem, problem) for _, problem in cases]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_bytes(spark, tmp_path, compression):
    sources = [
        make_warc_response(1, bytes(range(256))),
        make_warc_response(2, make_warc_response(3, b"nested")),
        make_warc_response(4, b""),
    ]
    write_records(
        make_records_df(spark, [*sources, None]).coalesce(2),
        str(tmp_path / "out"),
        compression,
    )
    assert collect_sorted_tuples(read_records(spark, str(tmp_path / "out"))) == [
        (source,) for source in sources
    ]


def test_empty_input(spark):
    assert collect_dicts(derive_records(make_records_df(spark, []))) == []
