import csv
import logging

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, run_sql, save_tables
from tillroll import SourceError, run_sales_batch
from tillroll.cli import main
from tillroll.functions.csv_text import MISSING_TOKENS
from tillroll.queries.definitions import load_sql_definition
from tillroll.reports.headline import METRICS
from tillroll.sources.schemas import SCHEMAS, SOURCE_KEYS


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    tables = generate_messy_tables()
    for name in SOURCE_KEYS:
        with (export_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([SCHEMAS[name].names, *tables[name]])
    return export_dir


def read_report_rows(report_dir):
    (path,) = report_dir.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_batch_overwrites_partial_output_of_interrupted_run(
    spark, exports, tmp_path, caplog
):
    out_dir = tmp_path / "out"
    (out_dir / "sales_fact" / "_temporary").mkdir(parents=True)
    (out_dir / "sales_fact" / "part-99999.csv").write_text("order_id\nleft over\n")
    with caplog.at_level(logging.INFO, "tillroll"):
        result = run_sales_batch(spark, exports, out_dir)

    loaded_tables = {
        name: [
            tuple(None if v in MISSING_TOKENS else v for v in values) for values in rows
        ]
        for name, rows in generate_messy_tables().items()
    }
    loaded_dir = save_tables(tmp_path / "loaded", loaded_tables)
    for name, output in result.outputs.items():
        assert_same_rows(output, run_sql(loaded_dir, load_sql_definition(name))[1])
    for name, findings in result.findings.items():
        assert_same_rows(findings, run_sql(loaded_dir, load_sql_definition(name))[1])
        assert name in caplog.text

    _, _, column_counts, totals = zip(*collect_rows(result.reconciliation()))
    assert column_counts == (43, 2, 4, 5)
    assert max(totals) - min(totals) < 0.01

    assert (
        tuple(row["Metric"] for row in read_report_rows(out_dir / "summary_statistics"))
        == METRICS
    )
    revenues = [
        float(row["total_revenue"])
        for row in read_report_rows(out_dir / "category_summary")
    ]
    assert revenues == sorted(revenues, reverse=True)
    trend = read_report_rows(out_dir / "monthly_trend")
    months = [(int(row["year"]), int(row["month"])) for row in trend]
    assert months == sorted(months)


def test_missing_column_fails_before_writing_output(spark, exports, tmp_path):
    (exports / "payments.csv").write_text("order_id\n")
    with pytest.raises(SourceError, match="payments"):
        run_sales_batch(spark, exports, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cli_accepts_settings_and_file_name_overrides(spark, exports, tmp_path, capsys):
    (exports / "reviews.csv").rename(exports / "ratings.csv")
    command = [
        "run",
        str(exports),
        str(tmp_path / "out"),
        "--categories",
        "no such category",
    ]
    assert main(command) == 1
    assert "reviews" in capsys.readouterr().err

    assert main([*command, "--file", "reviews", "ratings.csv"]) == 0
    assert read_report_rows(tmp_path / "out" / "sales_fact") == []
    assert "$0.00" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, messy_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "category_share" in capsys.readouterr().out
    assert (
        main(["query", "category_share", str(messy_dir), "--output-dir", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "category_share")).count() > 0
