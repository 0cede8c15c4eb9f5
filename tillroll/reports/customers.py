"""Customer reports: cohort retention, RFM scores and top cities by revenue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent, sum_money
from tillroll.functions.times import month_index
from tillroll.operators.quantiles import SortedColumn
from tillroll.operators.ranking import top_per_group
from tillroll.reports import measures
from tillroll.session import run_concurrently
from tillroll.sources.schemas import PURCHASED_AT_COL
from tillroll.storage.scratch import materialize

_TOP_SCORE = 5


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    by_customer_month = fact.groupBy("customer_id", measures.purchase_month())
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    activity = by_customer_month.agg(measures.revenue()).withColumn(
        "cohort_month", first_month
    )
    months_since = month_index("month_start") - month_index("cohort_month")
    cohort_activity = activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), measures.revenue())
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "revenue",
    )


def customer_values(fact: DataFrame) -> DataFrame:
    """Compute each customer's RFM values, with recency in days before the last sale in `fact`."""
    last_date = fact.agg(F.to_date(F.max(PURCHASED_AT_COL))).scalar()
    customers = fact.groupBy("customer_id").agg(
        F.to_date(F.max(PURCHASED_AT_COL)).alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        sum_money("revenue").alias("monetary"),
    )
    recency = F.datediff(last_date, "last_purchase").alias("recency_days")
    return customers.select("customer_id", recency, "frequency", "monetary")


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each `customer_values` metric from 1 to 5 by the share of customers who rank lower."""
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary").cast("double"),
    }
    customers = materialize(customer_values(fact)).withColumns(score_inputs)
    scorers = {name: partial(_quintile_score, customers, name) for name in score_inputs}
    return customers.withColumns(run_concurrently(fact.sparkSession, scorers))


def _quintile_score(df: DataFrame, column: str) -> Column:
    """Return the score 1 + floor(5 * w / n), where w of the n values are lower than the row's.

    At least k values are lower if and only if the row's value exceeds the k-th lowest. Four
    thresholds therefore determine all scores, which avoids a global sort of the customers.
    """
    sorted_column = SortedColumn(df, column)
    score = F.lit(1)
    if sorted_column.size:
        ranks = [
            (i * sorted_column.size - 1) // _TOP_SCORE for i in range(1, _TOP_SCORE)
        ]
        for threshold in sorted_column.values_at(ranks):
            score += (F.col(column) > threshold).cast("int")
    return score


def top_cities_per_state(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` cities by revenue in each state, ignoring case and surrounding spaces."""
    normalized = fact.withColumns(
        {
            "state": F.upper(F.trim("customer_state")),
            "city": F.lower(F.trim("customer_city")),
        }
    ).filter("state != '' AND city != ''")
    cities = normalized.groupBy("state", "city").agg(
        measures.revenue_in_cents(), measures.customers()
    )
    states = normalized.groupBy("state").agg(
        sum_money("revenue").alias("state_revenue")
    )
    top_cities = top_per_group(cities, ["state"], [F.desc("revenue"), "city"], top_n)
    share = percent("revenue", "state_revenue").alias("state_share_pct")
    return top_cities.join(states, "state").select(
        "state", "place", "city", "revenue", "customers", share
    )
