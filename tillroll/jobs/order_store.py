"""A persisted orders table maintained by upserts from the order change log."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.joins import attach
from tillroll.sources.schemas import SCHEMAS, UPDATE_VERSION_COLUMNS
from tillroll.sources.stored import KeyedTable
from tillroll.storage.folders import Location

_ORDER_COLUMNS = SCHEMAS["shop_orders"].names
_NULL_VERSION_EXPRS = (
    "CAST(NULL AS bigint) AS update_id",
    "CAST(NULL AS timestamp_ntz) AS updated_at",
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order as a full order row with its version columns."""
    latest_update = F.max(F.struct(*UPDATE_VERSION_COLUMNS, *_ORDER_COLUMNS[1:])).alias(
        "winner"
    )
    latest_df = drop_nulls(updates, ["order_id"]).groupBy("order_id").agg(latest_update)
    return latest_df.select("order_id", "winner.*").select(
        *_ORDER_COLUMNS, "update_id", "updated_at"
    )


def split_by_arrival(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change log into `num_batches` batches of similar size, ordered by arrival time."""
    received_secs = F.expr(
        "CAST(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"
    )
    probabilities = [i / num_batches for i in range(num_batches + 1)]
    quantiles = updates.agg(F.percentile_approx(received_secs, probabilities)).first()[
        0
    ]
    if quantiles is None:
        return []
    bounds = [float("-inf"), *quantiles[1:-1], float("inf")]
    return [
        updates.filter((received_secs > start) & (received_secs <= end))
        for start, end in pairwise(bounds)
    ]


class OrderStore:
    """An orders table that tracks the version of the last update applied to each order.

    An update is applied only if it is newer than the stored row. Merges are therefore idempotent,
    tolerate late, out-of-order or duplicate batches, and are safe to retry if interrupted.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self._table = KeyedTable(spark, path, "order_id")

    def start(self, orders: DataFrame) -> None:
        """Initialize or reset the table from an orders export."""
        self._table.overwrite(orders.selectExpr(*_ORDER_COLUMNS, *_NULL_VERSION_EXPRS))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each order, replacing all of that order's existing rows."""
        stored_versions = drop_nulls(self.read(), ["update_id"]).select(
            "order_id", F.struct(*UPDATE_VERSION_COLUMNS).alias("stored")
        )
        joined_df = attach(get_latest_updates(updates), stored_versions, "order_id")
        newer_df = joined_df.filter(
            F.isnull("stored") | (F.struct(*UPDATE_VERSION_COLUMNS) > F.col("stored"))
        )
        self._table.replace(newer_df.drop("stored"))

    def read(self) -> DataFrame:
        """Return the current orders. Version columns are null for orders never updated."""
        return self._table.read()
