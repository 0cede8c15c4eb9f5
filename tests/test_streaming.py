"""Test that streaming results match batch results despite reordering, restarts and replays."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.delivery_model import build_ingestion_summary
from tests.messy_shop import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, run_sql, save_tables
from tillroll.cli import main
from tillroll.queries import streams
from tillroll.queries.definitions import load_sql_definition
from tillroll.sources.tables import stream_table
from tillroll.streaming.files import FILE_LOG_TABLE, QUARANTINE_TABLE, read_ingested
from tillroll.streaming.orders import maintain_payment_rollup, join_orders_with_reviews

STREAMED_TABLES = {
    "stream_clean_sales": ["order_items"],
    "stream_monthly_trend": ["order_items"],
    "stream_payment_rollup": ["payments"],
    "stream_order_state": ["order_updates"],
    "stream_update_quality": ["order_updates"],
    "stream_order_reviews": ["shop_orders", "reviews"],
    "stream_file_ingest": ["csv_files"],
}


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def run_with_interruptions(spark, name, folder):
    """Stream randomly ordered rows in two halves, replaying the first half's micro-batch."""
    tables = generate_messy_tables()
    stream_inputs = {table: list(tables.pop(table)) for table in STREAMED_TABLES[name]}
    for rows in stream_inputs.values():
        random.Random(5).shuffle(rows)
    data_dir = save_tables(folder / "data", tables)
    output_dir = folder / "out"
    job = getattr(streams, name)

    save_tables(
        data_dir, {table: rows[::2] for table, rows in stream_inputs.items()}, "early"
    )
    job(spark, data_dir, output_dir)
    remove_last_commit(output_dir)
    job(spark, data_dir, output_dir)
    save_tables(
        data_dir, {table: rows[1::2] for table, rows in stream_inputs.items()}, "late"
    )
    return job(spark, data_dir, output_dir).collect()


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_with_interruptions, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_and_replays_do_not_drop_or_duplicate_rows(
    interrupted, messy_dir, name
):
    if name == "stream_file_ingest":
        expected = build_ingestion_summary(generate_messy_tables()["csv_files"])
    else:
        expected = run_sql(messy_dir, load_sql_definition(name))[1]
    assert_same_rows(interrupted[name].result(), expected)


def test_running_rollup_replaces_default_payment_type(spark, tmp_path):
    save_tables(tmp_path, {"payments": [("o", None, None, None)] * 2})
    payments_df = stream_table(spark, tmp_path, "payments")
    job = maintain_payment_rollup(
        payments_df, tmp_path / "out", every="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert collect_rows(job.read()) == [("o", 2, 0.0, None, "credit_card")]
        staging_dir = save_tables(
            tmp_path / "staged", {"payments": [("o", "voucher", 2, 5.0)]}
        )
        (staging_dir / "payments.parquet/first.parquet").rename(
            tmp_path / "payments.parquet/2.parquet"
        )
        job.query.processAllAvailable()
        assert collect_rows(job.read()) == [("o", 3, 5.0, 2, "voucher")]
    finally:
        job.query.stop()


def test_landing_files_are_ingested_once_per_file_name(spark, tmp_path):
    header = "order_id,review_score,review_comment_message,review_creation_date"
    csv_text = f'{header}\r\no1,5,"two\r\nlines",\r\no2,five,,\r\n'
    landing_dir = tmp_path / "landing" / "reviews"
    landing_dir.mkdir(parents=True)
    command = ["ingest", str(landing_dir.parent), str(tmp_path / "out")]

    (landing_dir / "week 1+é%.csv").write_bytes(csv_text.encode())
    (landing_dir / "empty.csv").write_bytes(b"\n")
    (landing_dir / "no bytes.csv").touch()
    assert main(command) == 0
    (landing_dir / "again.csv").write_bytes(csv_text.encode())
    assert main(command) == 0

    def read_output(name, *columns):
        return read_ingested(spark, tmp_path / "out", name).select(
            "file_name", *columns
        )

    file_names = ("week 1+é%.csv", "again.csv")
    messages_df = read_output("reviews", "review_comment_message")
    assert_same_rows(messages_df, [(name, "two\r\nlines") for name in file_names])
    assert_same_rows(
        read_output(QUARANTINE_TABLE, "record_text"),
        [(name, "o2,five,,") for name in file_names],
    )
    statuses = [
        ("empty.csv", "empty"),
        ("no bytes.csv", "empty"),
        *((name, "ok") for name in file_names),
    ]
    assert_same_rows(read_output(FILE_LOG_TABLE, "status"), statuses)


def test_salting_hot_order_keys_preserves_join_results(spark, messy_dir, tmp_path):
    expected = run_sql(messy_dir, load_sql_definition("stream_order_reviews"))[1]
    input_streams = (
        stream_table(spark, messy_dir, name) for name in ("shop_orders", "reviews")
    )
    job = join_orders_with_reviews(
        *input_streams, tmp_path, heavy_orders={pair[0] for pair in expected[::2]}
    )
    assert_same_rows(job.result(), expected)
