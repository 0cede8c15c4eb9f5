"""Streaming jobs for order updates, payments, orders and reviews."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total_amount
from tillroll.functions.times import parse_time
from tillroll.operators.cleaning import is_complete, drop_nulls
from tillroll.plans.orders import filter_dated_sales, is_sale, parse_order_timestamps
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import (
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    UPDATE_VERSION_COLUMNS,
)
from tillroll.storage.folders import Location, child
from tillroll.streaming.runner import (
    StreamJob,
    deduplicate_before_stateful_op,
    upsert_streaming_aggregate,
    start,
)

LATE_AFTER_DAYS = 1
REVIEW_PERIOD_DAYS = 60
HOT_ORDER_SALT_BUCKETS = 64


def track_order_states(
    updates: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamJob:
    """Track each order's latest status, setting ``reversed`` if it was delivered but no longer is."""
    deduplicated_updates = deduplicate_before_stateful_op(
        drop_nulls(updates, ["order_id"]), ["update_id"]
    )
    update_summaries = deduplicated_updates.groupBy("order_id").agg(
        F.count("*").alias("updates"),
        F.max(F.struct(*UPDATE_VERSION_COLUMNS, "order_status")).alias("latest"),
        F.min(F.when(is_sale(settings), F.col("updated_at"))).alias(
            "first_delivered_at"
        ),
    )
    order_states = update_summaries.select(
        "order_id",
        "updates",
        "latest.update_id",
        "latest.updated_at",
        "latest.order_status",
        "first_delivered_at",
    ).withColumn("reversed", F.isnotnull("first_delivered_at") & ~is_sale(settings))
    return upsert_streaming_aggregate(order_states, "order_id", output_dir, every)


def monitor_update_quality(
    updates: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamJob:
    """Count late-arriving updates and updates that cleaning would drop, by update date."""
    deduplicated_updates = parse_order_timestamps(
        deduplicate_before_stateful_op(updates, ["update_id"])
    )
    arrival_deadline = F.col("updated_at") + F.make_dt_interval(F.lit(LATE_AFTER_DAYS))
    daily_metrics = deduplicated_updates.groupBy(
        F.to_date("updated_at").alias("update_date")
    ).agg(
        F.count("*").alias("updates"),
        F.count_if(F.col("received_at") > arrival_deadline).alias("late_updates"),
        F.count_if(is_sale(settings)).alias("delivered_updates"),
        F.count_if(~is_complete(["customer_id", PURCHASED_AT_COL])).alias(
            "missing_critical"
        ),
        F.count_if(is_sale(settings) & F.isnull(DELIVERED_AT_COL)).alias(
            "undated_deliveries"
        ),
    )
    return upsert_streaming_aggregate(daily_metrics, "update_date", output_dir, every)


def maintain_payment_rollup(
    payments: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update each order's payment summary, as defined by `rollup_payments`.

    The state holds one counter per payment type used by an order. The default type is applied after
    aggregation, so it never displaces a later-arriving payment type as the mode.
    """
    most_common_type = F.mode("payment_type", deterministic=True)
    payments_by_order = drop_nulls(payments, ["order_id"]).groupBy("order_id")
    summaries = payments_by_order.agg(
        F.count("*").alias("payment_rows"),
        total_amount("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        F.coalesce(most_common_type, F.lit(settings.default_payment_type)).alias(
            "payment_type"
        ),
    )
    return upsert_streaming_aggregate(summaries, "order_id", output_dir, every)


def join_orders_with_reviews(
    orders: DataFrame,
    reviews: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    every: str | None = None,
    heavy_orders: Collection[str] = (),
) -> StreamJob:
    """Join delivered orders to reviews within their review period and append the distinct pairs.

    This is a stream-stream join, so either side may arrive first. Both sides are deduplicated before
    the join to keep its state small and its output distinct. The join key includes a time bucket, so
    an order only matches reviews in the two buckets that overlap its review period.

    Args:
        heavy_orders: Hot order IDs whose reviews are salted across state partitions, even within a
            time bucket. The list must not change after the stream is first started.
    """
    spark = orders.sparkSession
    sales = filter_dated_sales(drop_nulls(orders, ["order_id"]), settings).select(
        "order_id", "customer_id", F.col(PURCHASED_AT_COL).alias("purchased_at")
    )
    scores = reviews.select(
        "order_id",
        parse_time("review_creation_date").alias("reviewed_at"),
        "review_score",
    ).filter(is_complete(["order_id", "reviewed_at"]))
    purchased_at = F.col("purchased_at")
    deadline = purchased_at + F.make_dt_interval(F.lit(REVIEW_PERIOD_DAYS))
    num_salts = F.when(
        F.col("order_id").isin(list(heavy_orders)), HOT_ORDER_SALT_BUCKETS
    ).otherwise(1)
    sales = (
        deduplicate_before_stateful_op(sales, sales.columns)
        .withColumn(
            "span",
            F.explode(
                F.array(
                    _review_period_bucket(purchased_at), _review_period_bucket(deadline)
                )
            ),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    scores = deduplicate_before_stateful_op(scores, scores.columns).withColumns(
        {
            "span": _review_period_bucket(F.col("reviewed_at")),
            "salt": F.pmod(F.hash(*scores.columns), num_salts),
        }
    )
    order_reviews = sales.join(scores, ["order_id", "span", "salt"]).drop(
        "span", "salt"
    )
    reviews_in_period = order_reviews.filter(
        F.col("reviewed_at").between(purchased_at, deadline)
    )

    path = child(output_dir, "table")
    query = start(
        spark,
        reviews_in_period.writeStream.format("parquet").option("path", path),
        output_dir,
        every,
    )
    return StreamJob(
        query, lambda: spark.read.schema(reviews_in_period.schema).parquet(path)
    )


def _review_period_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(timestamp)) / REVIEW_PERIOD_DAYS)
