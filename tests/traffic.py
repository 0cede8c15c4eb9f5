"""Test helpers for measuring the data a job shuffles and materializes."""

import pyarrow.parquet as pq

from tests.support import row
from tillroll.storage import scratch

# Force shuffle joins, as on large tables, and disable AQE so the plan does not change at runtime.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(df, column: str = "") -> int:
    """Execute `df` and count rows in shuffles that include `column`. Assumes `NO_BROADCAST_CONF`."""
    fresh_df = df.select("*")
    fresh_df.collect()
    nodes = [fresh_df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in node.output().toString():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return row_count


def get_shuffled_types(df, column: str) -> list[str]:
    """Return the type of `column` in each shuffle that includes it. Assumes `NO_BROADCAST_CONF`."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    types = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            types.append(node.schema().apply(column).dataType().simpleString())
        nodes += map(node.children().apply, range(node.children().size()))
    return types


def track_scratch_tables(monkeypatch) -> list:
    """Return a list that records every scratch table materialized after this call."""
    tables, original_write = [], scratch._through

    def write_spy(*args):
        tables.append(written_df := original_write(*args))
        return written_df

    monkeypatch.setattr(scratch, "_through", write_spy)
    return tables


def get_parquet_codecs(*tables) -> set[str]:
    """Return the compression codecs used by the tables' Parquet files."""
    footers = (pq.read_metadata(path) for df in tables for path in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def generate_skewed_product_tables(num_orders: int) -> dict[str, list[tuple]]:
    """Generate the seven source tables for single-item orders; every tenth has the same product."""
    indices = range(num_orders)
    return {
        "order_items": [
            row("order_items", order_id=f"o{n}", product_id=f"p{n if n % 10 else 0}")
            for n in indices
        ],
        "products": [row("products", product_id=f"p{n}") for n in indices],
        "category_translation": [row("category_translation")],
        "shop_orders": [
            row("shop_orders", order_id=f"o{n}", customer_id=f"c{n}") for n in indices
        ],
        "shop_customers": [row("shop_customers", customer_id=f"c{n}") for n in indices],
        "reviews": [row("reviews", order_id=f"o{n}") for n in indices],
        "payments": [row("payments", order_id=f"o{n}") for n in indices],
    }
