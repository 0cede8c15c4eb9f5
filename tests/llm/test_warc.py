"""Tests for WARC processing. All responses, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import json

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_column
from tillroll.llm.warc import derive_records, read_archives, write_archives
from tillroll.llm.warc_records import build_record, compute_digest, parse_record

PAGE = (
    '<title>A &amp; B</title><script>"<p>"</script><!-- <p>no --><h1>Café</h1>'
    "<p title='>'>one <b>t</b>wo<br><A HREF=/x?a&amp;b>link</a>"
)
TEXT = "Café\none two\nlink".encode()


def response(body: bytes, *http_headers: str, kind="response", digest=None) -> bytes:
    http_headers = http_headers or ("Content-Type: text/html",)
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:uuid:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "http://example.com/é",
        "WARC-Block-Digest": digest or f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    return build_record(warc_headers.items(), block)


def table(spark, records):
    return with_conflicting_columns(
        create_df(spark, "record binary", [(record,) for record in records])
    )


def test_derived_records_reference_source_and_preserve_headers(spark):
    source = response(
        PAGE.encode(), "Content-Type: text/html", "X-A: 1", "X-A: 2\r\n folded"
    )
    metadata, conversion, *duplicates = derive_records(
        table(spark, [source, source])
    ).collect()
    assert (
        duplicates == [metadata, conversion]
        and metadata.record_id != conversion.record_id
    )

    original = parse_record(source)
    for row in (metadata, conversion):
        record = parse_record(row.record)
        assert record.get("warc-type") == row.record_type and row.problem is None
        assert record.get("warc-refers-to") == row.refers_to == "<urn:uuid:1>"
        assert record.get("warc-target-uri") == original.get("warc-target-uri")
        assert record.get("warc-block-digest") == compute_digest(record.body)
        assert record.get("warc-source-block-digest") == original.get(
            "warc-block-digest"
        )
        assert record.get("warc-source-payload-digest") == compute_digest(PAGE.encode())

    assert parse_record(conversion.record).body == TEXT
    metadata_body = json.loads(parse_record(metadata.record).body)
    assert list(map(tuple, metadata_body["warc_headers"])) == original.headers
    assert metadata_body["http_headers"][1:] == [["X-A", "1"], ["X-A", "2 folded"]]
    assert (metadata_body["title"], metadata_body["links"]) == ("A & B", ["/x?a&b"])
    assert metadata_body["conversion_id"] == conversion.record_id


def test_decodes_http_encodings_and_charsets(spark):
    html_header = "Content-Type: text/html"
    gzipped = gzip.compress(PAGE.encode())
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        response(
            chunked, html_header, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ): TEXT,
        response(PAGE.encode("latin-1"), f"{html_header}; charset=ISO-8859-1"): TEXT,
        response(b"<meta charset=cp1252>" + PAGE.encode("cp1252")): TEXT,
        response(PAGE.encode("utf-16")): TEXT,
        response(
            b"<p>\xff", "Content-Type: text/plain; charset=nonsense"
        ): "<p>\ufffd".encode(),
        response(b""): b"",
        response(b"<p>long" * 200_000 + b"<a " * 50_000): b"\n".join(
            [b"long"] * 200_000
        ),
    }
    conversions = derive_records(table(spark, cases)).filter(
        "record_type = 'conversion'"
    )
    assert [
        parse_record(record).body for record in collect_column(conversions, "record")
    ] == [*cases.values()]


def test_reports_invalid_records_without_failing(spark):
    records = [
        None,
        b"",
        response(b"cut short")[:-9],
        response(b"x", kind="request"),
        response(b"x", "Content-Type: image/png"),
        response(b"x", "Content-Type: text/html", "Content-Encoding: gzip"),
        response(b"x", digest=compute_digest(b"something else")),
    ]
    derived_df = derive_records(table(spark, records)).select("record_type", "problem")
    assert list(map(tuple, derived_df.collect())) == [
        *[(None, "not_a_record")] * 2,
        (None, "truncated_record"),
        ("metadata", None),
        ("metadata", "unreadable_coding"),
        ("metadata", "digest_mismatch"),
        ("conversion", "digest_mismatch"),
    ]
    assert derive_records(table(spark, [])).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip_arbitrary_bytes(spark, tmp_path, compression):
    records = [
        response(bytes(range(256))),
        response(response(b"nested")),
        response(b""),
    ]
    write_archives(
        table(spark, [*records, None]), tmp_path / "out", compression=compression
    )
    assert sorted(
        collect_column(read_archives(spark, tmp_path / "out"), "record")
    ) == sorted(records)


def test_recovers_intact_records_from_corrupt_archive(spark, tmp_path):
    first, second = response(b"one"), response(b"two")
    members = map(
        gzip.compress, [first, b"junk\r\n", second, response(bytes(range(256)))]
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members)[:-200])
    assert collect_column(read_archives(spark, tmp_path), "record") == [
        first,
        b"junk\r\n",
        second,
        None,
    ]


def test_build_record_prevents_header_injection():
    assert parse_record(
        build_record([("A", "x\r\nB: y"), ("C", None)], b"")
    ).headers == [
        ("A", "x%0D%0AB: y"),
        ("Content-Length", "0"),
    ]
