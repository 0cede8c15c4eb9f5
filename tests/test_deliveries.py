import pytest

from tests.delivery_model import validate_files, parse_records
from tests.support import assert_same_rows, collect_rows, run_sql, table
from tillroll.queries import inputs
from tillroll.sources import deliveries

REVIEW_HEADER = "order_id,review_score,review_comment_message,review_creation_date"


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, sample_data):
    return messy_dir if request.param == "messy" else sample_data / "sf0.1"


@pytest.fixture
def files(data_dir):
    return run_sql(data_dir, "FROM csv_files")[1]


def test_validates_file_headers(spark, data_dir, files):
    expected = list(validate_files(files))
    assert {status for _, _, status, *_ in expected} == {
        "ok",
        "empty",
        "missing_columns",
    }
    assert_same_rows(inputs.validate_file_headers(spark, data_dir), expected)


def test_item_records_are_parsed_or_rejected(spark, data_dir, files):
    expected = list(parse_records(files, "order_items"))
    assert {reason for _, _, reason, *_ in expected} == {
        None,
        "too_many_fields",
        "bad_number",
    }
    assert_same_rows(inputs.parse_item_files(spark, data_dir), expected)


def test_review_text_is_unchanged(spark, data_dir, files):
    records = parse_records(files, "reviews")
    expected = [
        (name, *values) for name, _, reason, *values in records if reason is None
    ]
    assert_same_rows(inputs.parse_review_files(spark, data_dir), expected)


def test_quarantines_invalid_input_with_raw_text(spark, tmp_path):
    texts = {"a.csv": f'{REVIEW_HEADER}\no1,"4,5"\no2,3\n', "b.csv": "order_id\no3"}
    files = table(
        spark, "csv_files", [(name, "reviews", text) for name, text in texts.items()]
    )
    outputs = deliveries.load(files, "reviews", tmp_path)
    assert collect_rows(outputs["accepted"]) == [("a.csv", 2, "o2", 3.0, None, None)]
    assert collect_rows(outputs["rejected_records"]) == [
        ("a.csv", 1, "bad_number", 'o1,"4,5"')
    ]
    rejected_files = outputs["refused_files"].select("file_name", "status", "file_text")
    assert collect_rows(rejected_files) == [
        ("b.csv", "missing_columns", texts["b.csv"])
    ]


def test_large_fields_and_files_are_not_truncated(spark):
    message = 'a "quote",\r\n' * 100_000
    csv_text = '{}\no,1,"{}",d'.format(REVIEW_HEADER, message.replace('"', '""'))
    files = table(
        spark, "csv_files", [("f", "reviews", csv_text + "\no,2,é,d" * 100_000)]
    )
    counts = (
        deliveries.parse_records(files, "reviews")
        .groupBy("review_comment_message")
        .count()
    )
    assert_same_rows(counts, [(message, 1), ("é", 100_000)])
