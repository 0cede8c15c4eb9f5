"""Streaming jobs for order items. Static tables are read once, at job startup.

The static tables are bucketed by join key, so each micro-batch shuffles only its own rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import revenue, total_amount
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.lookups import attach_bucketed, store_bucketed
from tillroll.plans.cleaning import prefilter_sources, filter_complete_sales
from tillroll.plans.combine import (
    DuplicatePolicy,
    enrich_items,
    order_details,
    product_details,
    choose_join_strategy,
)
from tillroll.plans.orders import filter_dated_sales
from tillroll.reports import measures
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import PURCHASED_AT_COL
from tillroll.sources.stored import BatchTable
from tillroll.sources.tables import SalesSources
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import staged
from tillroll.streaming.runner import StreamJob, deduplicate_stream, start

_TREND_SCHEMA = "year int, month int, item_rows bigint, orders bigint, revenue double"


def clean_sales_stream(
    sources: SalesSources,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamJob:
    """Append the eligible sales rows for each new item in the ``sources.order_items`` stream.

    Outlier trimming and imputation need the full table and are left to `plans.cleaning`. Items are
    prefiltered and then deduplicated before the enrichment joins, so the state holds fewer, narrower rows.
    """
    spark = sources.order_items.sparkSession
    sources = prefilter_sources(sources, settings)
    empty_items = spark.createDataFrame([], sources.order_items.schema).limit(0)
    join_strategy = choose_join_strategy(sources.replace(order_items=empty_items))
    lookup_specs = {
        "products": (
            product_details(sources, settings, DuplicatePolicy.DROP),
            "product_id",
        ),
        "orders": (
            order_details(sources, settings, DuplicatePolicy.DROP, join_strategy),
            "order_id",
        ),
    }
    lookups = run_concurrently(
        spark,
        {name: partial(store_bucketed, *spec) for name, spec in lookup_specs.items()},
    )

    def build_eligible_sales(items: DataFrame) -> DataFrame:
        return filter_complete_sales(
            enrich_items(items, **lookups, join=attach_bucketed), settings
        )

    table = BatchTable(
        spark, child(output_dir, "table"), build_eligible_sales(empty_items).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, spark) as items:
            table.write(build_eligible_sales(items), batch_id)

    matched_items = attach_bucketed(
        sources.order_items, lookups["products"], "product_id", "semi"
    )
    writer = deduplicate_stream(matched_items).writeStream.outputMode("update")
    return StreamJob(
        start(spark, writer.foreachBatch(append_batch), output_dir, every), table.read
    )


def maintain_monthly_trend(
    items: DataFrame,
    orders: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamJob:
    """Maintain distinct item and order counts and revenue for delivered orders, by purchase month.

    Each item is exploded into an item row and an order marker row (null ``item``), and both are
    deduplicated across micro-batches. This makes the distinct order count additive too, so each
    batch's totals can be added to the previous report.
    """
    spark = items.sparkSession
    purchased_at = F.min(PURCHASED_AT_COL)
    order_months = store_bucketed(
        filter_dated_sales(orders, settings)
        .groupBy("order_id")
        .agg(F.year(purchased_at).alias("year"), F.month(purchased_at).alias("month")),
        "order_id",
    )
    report_table = BatchTable(spark, child(output_dir, "table"), _TREND_SCHEMA)

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        amounts = batch_df.select("*", "item.price", "item.freight_value")
        order_deltas = amounts.groupBy("order_id").agg(
            F.count("item").alias("item_rows"),
            F.count_if(F.isnull("item")).alias("orders"),
            total_amount(revenue()).alias("revenue"),
        )
        count_exprs = (F.sum(name).alias(name) for name in ("item_rows", "orders"))
        with staged(order_deltas, spark) as staged_deltas:
            deltas_with_month = attach_bucketed(
                staged_deltas, order_months, "order_id", "inner"
            ).drop("order_id")
            grouped_by_month = deltas_with_month.unionByName(
                report_table.read_latest()
            ).groupBy("year", "month")
            report_table.write(
                grouped_by_month.agg(*count_exprs, measures.revenue()), batch_id
            )

    items_and_order_markers = drop_nulls(items, ["order_id"]).selectExpr(
        "order_id", "explode(array(struct(* EXCEPT (order_id)), NULL)) AS item"
    )
    writer = deduplicate_stream(items_and_order_markers).writeStream.outputMode(
        "update"
    )
    query = start(spark, writer.foreachBatch(update_report), output_dir, every)
    return StreamJob(query, report_table.read_latest)
