"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SCHEMAS, SOURCE_KEYS
from tillroll.sources.tables import SalesSources, conform_to_schema

# Default rows for one valid sale. Tests override only the values they need.
DEFAULT_ROWS = {
    "order_items": ("o1", 1, "p1", "s1", "2023-01-05 10:00:00", 40.0, 5.0),
    "products": ("p1", "fragrancias", 250.0, 10.0, 6.0, 7.0),
    "category_translation": ("fragrancias", "perfumery"),
    "shop_orders": (
        "o1",
        "c1",
        "delivered",
        "2023-01-02 10:00:00",
        "2023-01-09 12:00:00",
    ),
    "shop_customers": ("c1", "vila nova", "QM", "01234"),
    "reviews": ("o1", 5.0, None, "2023-01-11 08:00:00"),
    "payments": ("o1", "voucher", 1, 45.0),
}


def row(name: str, **overrides) -> tuple:
    """Return a table's default row with the given column overrides applied."""
    defaults = dict(zip(SCHEMAS[name].names, DEFAULT_ROWS[name]))
    assert overrides.keys() <= defaults.keys()
    return tuple((defaults | overrides).values())


def arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, values, strict=True)) for values in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema: str | StructType, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def table(spark, name: str, rows) -> DataFrame:
    return conform_to_schema(create_df(spark, SCHEMAS[name], rows), name)


def create_sales_sources(spark, **overrides: list[dict]) -> SalesSources:
    """Create the seven source tables, each with its default row or one row per override dict."""
    rows = {
        name: [row(name, **values) for values in overrides.get(name, [{}])]
        for name in SOURCE_KEYS
    }
    return SalesSources(
        **{name: table(spark, name, rows[name]) for name in SOURCE_KEYS}
    )


def save_tables(
    data_dir: Path, tables: dict[str, list[tuple]], part: str = "first"
) -> Path:
    """Write one Parquet part file to each table's directory under `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(SCHEMAS[name], rows), table_dir / f"{part}.parquet")
    return data_dir


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(result) -> list[tuple]:
    return [
        tuple(record)
        for record in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def collect_column(df: DataFrame, column) -> list:
    return [record[0] for record in df.select(column).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets, with a tolerance for floating-point summation order."""

    def sort_key(values):
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        rounded_floats = [
            round(value, 5) for value in values if isinstance(value, float)
        ]
        return non_floats, rounded_floats, repr(values)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
