import csv
from datetime import datetime

import pytest

from tests.messy_shop import MESSAGES
from tests.support import assert_same_rows, create_df, collect_rows
from tillroll.functions.csv_text import MISSING_TOKENS
from tillroll.sources.csv_exports import read_export, write_csv, write_report
from tillroll.sources.tables import SourceError

# Synthetic strings that cover CSV edge cases.
TEXTS = ['"', '""', '\\"so\\"', "a\rb", "\n", "\t", " ", "#1", "007", "a\0b"]
TEXTS += filter(None, MESSAGES)
REVIEW_HEADER = "order_id,review_score,review_comment_message,review_creation_date"


def export(tmp_path, text, name="export.csv"):
    path = tmp_path / name
    path.write_bytes(text.encode())
    return path


def read_with_python(csv_dir):
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += [tuple(record.values()) for record in csv.DictReader(file)]
    return records


def test_text_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = [(text, datetime(2022, 3, 13, 2, 30), text) for text in TEXTS]
    df = create_df(
        spark, "a string, t timestamp_ntz, b string", [*rows, ("", None, None)]
    )
    assert_same_rows(
        write_csv(df, tmp_path / "new" / "out"), [*rows, (None, None, None)]
    )
    string_rows = [(text, "2022-03-13 02:30:00", text) for text in TEXTS] + [
        ("", "", "")
    ]
    assert_same_rows(read_with_python(tmp_path / "new" / "out"), string_rows)


def test_write_report_overwrites_with_single_sorted_file(spark, tmp_path):
    write_csv(spark.range(100, 200), tmp_path / "out")
    write_report(spark.range(20).repartition(5), tmp_path / "out", ["id"])
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert read_with_python(tmp_path / "out") == [(str(n),) for n in range(20)]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = export(tmp_path, "keep me", "notes.txt")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), target)
    assert notes.read_text() == "keep me"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("last_name", ["order_id", '"order_id"'])
def test_resolves_columns_by_name_and_preserves_newlines(
    spark, tmp_path, line_end, last_name
):
    lines = [
        f"\ufeffreview_creation_date,extra,review_comment_message,review_score,{last_name}",
        'today,x,"one\r\ntwo\nthree",4,007',
        "",
        ',," ""hi"", there\\",five,"o2"',
        "short",
        "long,x,text,1,o3,surplus",
        ",,,,",
    ]
    path = export(tmp_path, line_end.join(lines) + line_end)
    expected = [
        ("007", 4.0, "one\r\ntwo\nthree", "today"),
        ("o2", None, ' "hi", there\\', None),
        (None, None, None, "short"),
        ("o3", 1.0, "text", "long"),
        (None, None, None, None),
    ]
    assert_same_rows(read_export(spark, path, "reviews"), expected)


def test_missing_value_tokens_are_null_whether_quoted_or_not(spark, tmp_path):
    lines = [f'o,{token},"{token}",{token}' for token in MISSING_TOKENS] + [
        "o,1, NA,Null"
    ]
    reviews = read_export(
        spark, export(tmp_path, "\n".join([REVIEW_HEADER, *lines])), "reviews"
    )
    null_rows = [("o", None, None, None)] * len(MISSING_TOKENS)
    assert collect_rows(reviews) == [*null_rows, ("o", 1.0, " NA", "Null")]


def test_extra_item_columns_pass_through(spark, tmp_path):
    header = "gift.note,order_id,order_item_id,product_id,seller_id,shipping_limit_date"
    path = export(tmp_path, f"{header},price,freight_value\nenjoy,o,3.0,p,s,,1.5,NA\n")
    items = read_export(spark, path, "order_items")
    assert items.columns[-1] == "gift.note"
    assert collect_rows(items) == [("o", 3, "p", "s", None, 1.5, None, "enjoy")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("single_line", [True, False])
def test_splits_files_into_partitions_only_in_single_line_mode(
    spark, tmp_path, set_conf, line_end, single_line
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    texts = ["plain", '"a", b'] if single_line else [*TEXTS, '"many"\n\n' * 300]
    rows = [
        (f"o{n}", 5.0, texts[n % len(texts)], texts[n // 9 % len(texts)])
        for n in range(300)
    ]
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [REVIEW_HEADER.split(","), *rows]
        )
    reviews = read_export(spark, tmp_path, "reviews", single_line=single_line)
    assert (reviews.rdd.getNumPartitions() > 5) == single_line
    expected = [
        [None if value in MISSING_TOKENS else value for value in row] for row in rows
    ]
    assert_same_rows(reviews, expected)


@pytest.mark.parametrize("single_line", [False, True])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, single_line):
    path = export(
        tmp_path, f'{REVIEW_HEADER}\no,1,a 5" brush,d\no,2,,d\no,3,a 7" one,d\n'
    )
    reviews = read_export(spark, path, "reviews", single_line=single_line).collect()
    assert [row[2] for row in reviews] == ['a 5" brush', None, 'a 7" one']


def test_handles_per_file_line_endings_and_preserves_quoted_trailing_cr(
    spark, tmp_path
):
    last_fields = ["text\r", "text\r\n", "\r", 'a"\r\nb']
    quoted_lines = [
        'o,1,m,"{}"'.format(text.replace('"', '""')) for text in last_fields
    ]
    for name, line_end in {"a.csv": "\n", "b.csv": "\r\n"}.items():
        export(
            tmp_path,
            line_end.join([REVIEW_HEADER, *quoted_lines, "o,1,m,NA", ""]),
            name,
        )
    expected = [("o", 1.0, "m", text) for text in [*last_fields, None]] * 2
    assert_same_rows(read_export(spark, tmp_path, "reviews"), expected)


@pytest.mark.parametrize("text", ["order_id,Review_Score\n", ""])
def test_missing_column_error_includes_source_name(spark, tmp_path, text):
    with pytest.raises(SourceError, match="reviews lacks.*review_score"):
        read_export(spark, export(tmp_path, text), "reviews")


@pytest.mark.parametrize("name", ["nothing.csv", ""], ids=["no file", "empty folder"])
def test_missing_file_error_includes_source_name(spark, tmp_path, name):
    with pytest.raises(SourceError, match="reviews"):
        read_export(spark, tmp_path / name, "reviews")


@pytest.mark.parametrize("single_line", [False, True])
def test_header_mismatch_between_files_raises(spark, tmp_path, single_line):
    export(tmp_path, f'{REVIEW_HEADER}\no,1,"two\nlines",date\n', "a.csv")
    export(
        tmp_path,
        ",".join(reversed(REVIEW_HEADER.split(","))) + "\ndate,text,1,o\n",
        "b.csv",
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, tmp_path, "reviews", single_line=single_line).collect()
