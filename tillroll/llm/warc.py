"""Read and write WARC archives, and derive metadata and plain-text records from their responses.

Every step is a narrow transformation with no shuffle. A derived record, including its ID and date,
depends only on its source record, so a retried task writes identical bytes.
"""

from __future__ import annotations

import codecs
import gzip
import html
import io
import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.dom import BLOCK_TAGS, NON_CONTENT_TAGS
from tillroll.llm.warc_records import (
    RECORD_END,
    Message,
    RecordError,
    build_record,
    decompress,
    digest_matches,
    compute_digest,
    parse_record,
    extract_payload,
    split_records,
)
from tillroll.storage.folders import Location

RECORDS_PER_FILE = 10_000
_BATCH_BYTES = 8 * 2**20

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string,"
    " block_digest string, source_block_digest string, source_payload_digest string,"
    " problem string, record binary"
)

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>?"""
_HIDDEN_CONTENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(sorted(NON_CONTENT_TAGS))})(?![\w-]){_REST_OF_TAG}"
    r"(?:(?<=/>)|(.*?)(?:</\1\s*>|\Z)))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<(?:/?([a-zA-Z][\w:-]*+)|[!?])({_REST_OF_TAG})")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_LINE_TAGS = BLOCK_TAGS | {"br", "hr"}


def read_archives(spark: SparkSession, path: Location) -> DataFrame:
    """Read plain or gzipped WARC files into one ``path``, ``record`` row per record.

    Each task holds one raw file in memory at a time. Unreadable data still produces a row for
    `derive_records` to report; for a truncated or corrupt gzip stream, that row's record is null.
    """
    files = (
        spark.read.format("binaryFile").load(os.fspath(path)).select("path", "content")
    )
    return _flat_map_rows(files, _read_file_records, "path string, record binary")


def write_archives(
    records: DataFrame, output_dir: Location, *, compression: str = "gzip"
) -> None:
    """Write the non-null ``record`` values as WARC files in a new directory.

    Spark's text writer passes the bytes through unchanged and commits only complete files. It names
    them ``part-*.txt`` and compresses each as a single stream.
    """
    record = records["record"]
    unterminated = F.substring(record, 1, F.length(record) - len(RECORD_END)).cast(
        "string"
    )
    writer = records.where(record.isNotNull()).select(unterminated).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        os.fspath(output_dir), compression=compression, lineSep=RECORD_END.decode()
    )


def derive_records(records: DataFrame, *, record_column: str = "record") -> DataFrame:
    """Derive a ``metadata`` record from each response, plus a ``conversion`` record if it is text.

    Both reference the response's ID and copy its URI, date and digests; digests missing from the
    source are computed. The metadata is JSON containing all WARC and HTTP headers in source order,
    the title, the links and the conversion's ID. The conversion contains all visible text in UTF-8,
    one block per line, and is empty for an empty body.

    Other record types are skipped. A null or unreadable record produces one row with only
    ``problem`` set. Digest mismatches and undecodable bodies are also reported in that column,
    alongside whatever could be derived. Records are not deduplicated, empty input produces no rows,
    and other input columns are ignored.

    Returns:
        One row per derived record, with its ``record`` bytes and main header fields as columns.
    """
    return _flat_map_rows(
        records.select(records[record_column].cast("binary")),
        _derive_from_record,
        _DERIVED_SCHEMA,
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for values in (values for batch in batches for values in zip(*batch.columns)):
            for row in func(*(value.as_py() for value in values)):
                buffer.append(row)
                buffer_size += sum(len(value) for value in row.values() if value)
                if buffer_size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _read_file_records(path: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        for record in split_records(
            gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
        ):
            yield {"path": path, "record": record}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"path": path}


def _derive_from_record(data: bytes | None) -> Iterator[dict]:
    try:
        source = parse_record(data)
    except RecordError as error:
        yield {"problem": str(error)}
        return
    if (source.get("warc-type") or "").lower() != "response":
        return

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    payload = extract_payload(response)
    block_digest, payload_digest = map(
        source.get, ["warc-block-digest", "warc-payload-digest"]
    )
    # Crawlers differ on whether the payload digest includes the transfer encoding, so accept both.
    digest_checks = (
        digest_matches(block_digest, source.body),
        digest_matches(payload_digest, payload)
        or digest_matches(payload_digest, response.body),
    )
    lineage = {
        "refers_to": source.get("warc-record-id"),
        "target_uri": source.get("warc-target-uri"),
        "date": source.get("warc-date"),
        "source_block_digest": block_digest or compute_digest(source.body),
        "source_payload_digest": payload_digest or compute_digest(payload),
        "problem": "digest_mismatch" if False in digest_checks else None,
    }
    try:
        content = _extract_content(response, payload)
    except RecordError as error:
        content, lineage["problem"] = {}, lineage["problem"] or str(error)

    conversions = []
    if "text" in content:
        text = content.pop("text").encode(errors="replace")
        conversions.append(
            _build_derived_row("conversion", "text/plain; charset=utf-8", text, lineage)
        )
        content["conversion_id"] = conversions[0]["record_id"]
    metadata = {
        "warc_headers": source.headers,
        "http_status": response.first_line,
        "http_headers": response.headers,
        "payload_bytes": len(payload),
        "problem": lineage["problem"],
    }
    yield _build_derived_row(
        "metadata", "application/json", json.dumps(metadata | content).encode(), lineage
    )
    yield from conversions


def _build_derived_row(
    record_type: str, content_type: str, block: bytes, lineage: dict
) -> dict:
    uuid_name = f"{record_type} {lineage['refers_to']} {lineage['target_uri']} {lineage['source_block_digest']}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    digest = compute_digest(block)
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": lineage["date"],
        "WARC-Target-URI": lineage["target_uri"],
        "WARC-Refers-To": lineage["refers_to"],
        "WARC-Source-Block-Digest": lineage["source_block_digest"],
        "WARC-Source-Payload-Digest": lineage["source_payload_digest"],
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    record_fields = {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": digest,
    }
    return lineage | record_fields | {"record": build_record(headers.items(), block)}


def _extract_content(response: Message, payload: bytes) -> dict:
    """Extract ``text`` from a text response, plus ``title`` and ``links`` if it is HTML."""
    content_type = (response.get("content-type") or "").lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        return {}
    text = _decode(decompress(payload, response.get("content-encoding")), content_type)
    if "html" not in content_type:
        return {"text": text}

    parts = _HIDDEN_CONTENT.split(text)
    titles = (
        inner
        for tag, inner in zip(parts[1::3], parts[2::3])
        if tag in ("title", "TITLE")
    )
    leading_text, *parts = _TAG.split("".join(parts[::3]))
    lines, links = [[leading_text]], []
    for tag, attributes, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        if tag in ("a", "A") and (href_match := _HREF.search(attributes)):
            links.append(html.unescape(href_match[href_match.lastindex]))
        elif tag and tag.lower() in _LINE_TAGS and lines[-1]:
            lines.append([])
        if trailing_text:
            lines[-1].append(trailing_text)
    visible_text = "\n".join(
        filter(None, (_normalise_text("".join(line)) for line in lines))
    )
    return {
        "title": _normalise_text(next(titles, None) or ""),
        "links": links,
        "text": visible_text,
    }


def _normalise_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, in that order; default to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1], "replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
