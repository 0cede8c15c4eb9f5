"""Reference implementation of file ingestion, built on Python's csv module."""

import csv
import io
import re

from tillroll.functions.csv_text import MISSING_TOKENS
from tillroll.sources.schemas import SCHEMAS

NUMERIC_COLUMN_TYPES = {
    "order_item_id": int,
    "price": float,
    "freight_value": float,
    "review_score": float,
}


def _split(text):
    records = [
        r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r
    ]
    return (records[0], records[1:]) if records else ([], [])


def _parse_number(numeric_type, text):
    pattern = r"-?[0-9]+" if numeric_type is int else r"-?[0-9]+(\.[0-9]+)?"
    if not re.fullmatch(pattern, text) or (
        numeric_type is int and not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    return numeric_type(text)


def validate_files(files):
    """Yield (file, source, status, missing columns, extra columns, record count) per file.

    Files from unknown sources are skipped.
    """
    for file_name, source, text in files:
        if source in ("reviews", "order_items"):
            header, records = _split(text)
            required = set(SCHEMAS[source].names)
            missing = sorted(required - set(header))
            extra = sorted(set(header) - required)
            status = "empty" if not header else "missing_columns" if missing else "ok"
            yield file_name, source, status, ",".join(missing), ",".join(extra), len(
                records
            )


def parse_records(files, target_source):
    """Yield (file, record number, reject reason, *values) for each record of `target_source`."""
    columns = SCHEMAS[target_source].names
    for file_name, source, text in files:
        header, records = _split(text)
        if source == target_source and set(columns) <= set(header):
            for record_number, fields in enumerate(records, start=1):
                reject_reason, values = _cast_fields(columns, header, fields)
                yield file_name, record_number, reject_reason, *(
                    values or [None] * len(columns)
                )


def _cast_fields(columns, header, fields):
    if len(fields) > len(header):
        return "too_many_fields", None
    fields = fields + [""] * len(header)
    values = []
    for column in columns:
        text = fields[header.index(column)]
        try:
            is_number = column in NUMERIC_COLUMN_TYPES and text not in MISSING_TOKENS
            values.append(
                _parse_number(NUMERIC_COLUMN_TYPES[column], text) if is_number else text
            )
        except ValueError:
            return "bad_number", None
    return None, [None if value in MISSING_TOKENS else value for value in values]


def build_ingestion_summary(files):
    """Yield (file, source, status, accepted, rejected, distinct orders) per known-source file."""
    for file_name, source, status, *_ in validate_files(files):
        records = [r for r in parse_records(files, source) if r[0] == file_name]
        accepted = [r for r in records if r[2] is None]
        order_ids = {r[3] for r in accepted} - {None}
        yield file_name, source, status, len(accepted), len(records) - len(
            accepted
        ), len(order_ids)
