"""Incremental refresh of the sales fact table and its reports from the order change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs.order_store import OrderStore
from tillroll.jobs.report_files import write_reports
from tillroll.operators.cleaning import Bounds
from tillroll.operators.joins import union_all
from tillroll.operators.sieve import bloom_semi_join
from tillroll.plans.catalogue import count_selected_items
from tillroll.plans.cleaning import (
    CleaningStats,
    eligible_sales,
    compute_cleaning_stats,
    trim_and_impute,
)
from tillroll.plans.features import add_features
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import UPDATE_VERSION_COLUMNS
from tillroll.sources.stored import KeyedTable
from tillroll.sources.tables import SalesSources
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS, ScratchTables, materialize

# The only columns needed to compute the cleaning statistics and find the orders they affect.
_STATISTICS_COLUMNS = ("order_id", "price", "review_score")


class FactStore:
    """Incrementally refreshes the fact table to match a full rebuild, writing only the changes.

    Price bounds and the median score depend on all rows, so an update can add or remove fact rows
    of other orders. The store therefore persists the eligible rows before outlier trimming and
    imputation. A refresh rejoins only the updated orders, recomputes the statistics, and rewrites
    those orders plus any whose stored prices and scores are inconsistent with the new statistics.

    No state about the fact table is kept outside the table itself, so a refresh interrupted at any
    point can be retried with the same updates, optionally including later ones. The other six
    sources are assumed to be static.
    """

    def __init__(
        self,
        base_dir: Location,
        sources: SalesSources,
        settings: SalesSettings = DEFAULT_SETTINGS,
    ):
        self._spark = sources.shop_orders.sparkSession
        self._folder = base_dir
        self._sources = sources
        self._settings = settings
        self._updated_orders = OrderStore(
            self._spark, child(base_dir, "updated_orders")
        )
        make_keyed_table = partial(
            KeyedTable, self._spark, key="order_id", write_options=ZSTD_WRITE_OPTIONS
        )
        self._eligible = make_keyed_table(child(base_dir, "eligible_sales"))
        self._fact = make_keyed_table(child(base_dir, "sales_fact"))

    def build(self) -> None:
        """Rebuild the fact table from the sources, discarding any previously applied updates."""
        self._updated_orders.start(self._sources.shop_orders.limit(0))
        self._eligible.overwrite(eligible_sales(self._sources, self._settings))
        eligible_df = self._eligible.read()
        stats = compute_cleaning_stats(eligible_df, self._settings)
        self._fact.overwrite(self._finish(eligible_df, stats))

    def refresh(self, updates: DataFrame) -> dict[str, DataFrame]:
        """Apply a batch of order updates, then rewrite and return the three reports."""
        self._updated_orders.merge(updates)
        current_orders = bloom_semi_join(
            self._updated_orders.read(), updates, "order_id"
        )
        orders = materialize(
            current_orders.drop(*UPDATE_VERSION_COLUMNS), ZSTD_WRITE_OPTIONS
        )
        self._eligible.replace(
            eligible_sales(self._sources_of(orders), self._settings), orders
        )

        eligible_df = self._eligible.read()
        with ScratchTables(self._spark, ZSTD_WRITE_OPTIONS) as scratch:
            stats_input_df = scratch.store(eligible_df.select(*_STATISTICS_COLUMNS))
            stats = compute_cleaning_stats(stats_input_df, self._settings)
            stale_ids = orders.select("order_id").union(
                self._orders_moved_by(stats, stats_input_df)
            )
            stale_ids = materialize(stale_ids.distinct(), ZSTD_WRITE_OPTIONS)
        refreshed_df = self._finish(
            bloom_semi_join(eligible_df, stale_ids, "order_id"), stats
        )
        self._fact.replace(refreshed_df, stale_ids)
        return self.write_reports()

    def read(self) -> DataFrame:
        """Return the current fact table."""
        return self._fact.read()

    def write_reports(self) -> dict[str, DataFrame]:
        """Write the three reports from the stored fact table under ``reports`` and return them."""
        initial_rows = count_selected_items(self._sources, self._settings)
        reports_dir = child(self._folder, "reports")
        return write_reports(self.read(), initial_rows, reports_dir, self._settings)

    def _finish(self, eligible_df: DataFrame, stats: CleaningStats) -> DataFrame:
        return add_features(trim_and_impute(eligible_df, stats), self._settings)

    def _sources_of(self, orders: DataFrame) -> SalesSources:
        """Filter the sources to the given orders and materialize them before downstream joins."""
        tables = self._sources.by_name()
        join_keys = {
            "order_items": "order_id",
            "reviews": "order_id",
            "payments": "order_id",
            "shop_customers": "customer_id",
        }
        tasks = {
            name: partial(
                materialize,
                bloom_semi_join(tables[name], orders, key),
                ZSTD_WRITE_OPTIONS,
            )
            for name, key in join_keys.items()
        }
        return self._sources.replace(
            shop_orders=orders, **run_concurrently(self._spark, tasks)
        )

    def _orders_moved_by(
        self, stats: CleaningStats, eligible_df: DataFrame
    ) -> DataFrame:
        """Return the IDs of orders whose trimming or imputation changes under `stats`.

        Except for updated orders, the fact table has every eligible row between its minimum and
        maximum price. Price alone therefore determines which rows are added or removed, and only
        imputed scores need to be compared.
        """
        stored_df = self.read().select(*_STATISTICS_COLUMNS)
        expected_df = trim_and_impute(eligible_df, stats)
        stored_bounds = Bounds(*stored_df.agg(F.min("price"), F.max("price")).first())
        added_df = expected_df.filter(~stored_bounds.contain("price").eqNullSafe(True))
        removed_df = stored_df.filter(
            ~stats.price_bounds.contain("price").eqNullSafe(True)
        )

        signed_df = expected_df.withColumn("sign", F.lit(1)).unionByName(
            stored_df.withColumn("sign", F.lit(-1))
        )
        imputed_df = bloom_semi_join(
            signed_df, eligible_df.filter("review_score IS NULL"), "order_id"
        )
        count_diffs = imputed_df.groupBy(*_STATISTICS_COLUMNS).agg(
            F.sum("sign").alias("balance")
        )
        return union_all(
            [added_df, removed_df, count_diffs.filter("balance != 0")]
        ).select("order_id")
