"""Forecast monthly revenue per category with an ensemble of a seasonal and a robust model.

The seasonal model multiplies a linear trend by a seasonal index. Small categories have too few
sales to estimate their own seasonality, so the index is pooled across categories. The trend is
fitted by weighted least squares, favouring recent months. That model is sensitive to spikes, so the
robust model uses the trailing 12-month median. Both ignore months with no sales in any category,
which more often indicate a closed shop than zero demand. In all other months, a category without
sales has revenue 0.

Ensemble weights come from rolling-origin validation: both models forecast from each of twelve
earlier origins and are evaluated only on months available at the actual forecast origin. To avoid
overfitting to a few months, the seasonal model's improvement is discounted for sampling noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import month_index
from tillroll.operators.calendar import get_date_range, explode_months, fill_gaps
from tillroll.reports import measures
from tillroll.sources.schemas import PURCHASED_AT_COL

_MODELS = ("seasonal", "robust")
# Exponential decay: each month's weight relative to the following month.
_MONTHLY_DECAY = 0.93
# Pseudo-count of years without seasonality, which shrinks each seasonal index towards 1.
_PRIOR_YEARS = 0.25
_VALIDATION_RUNS = 12
# The seasonal model gets full weight once it reduces the robust model's error by this fraction.
_SKILL_THRESHOLD = 0.5
# Number of standard errors subtracted from the error reduction to account for noise.
_STANDARD_ERRORS = 2


def forecast_revenue(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the next `horizon` months, and backtest the last `horizon` using only earlier data.

    Returns ``category``, ``month_start``, ``is_future``, ``actual_revenue`` and
    ``forecast_revenue``. The result is empty unless at least one month precedes the backtest.
    """
    start_date, end_date = get_date_range(fact, PURCHASED_AT_COL)
    by_category_month = fact.groupBy(measures.category(), measures.purchase_month())
    totals = by_category_month.agg(measures.revenue())
    series = fill_gaps(
        totals,
        ["category"],
        "month_start",
        explode_months(start_date, end_date, horizon),
    )
    is_open = F.bool_or(F.col("revenue") > 0).over(Window.partitionBy("month_start"))
    series = series.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    series = series.withColumn("is_open", is_open)

    first_month, last_month = (
        month_index(F.lit(day).cast("date")) for day in (start_date, end_date)
    )
    # One run per forecast origin, identified by its lag from the last month.
    lags = F.lit(list(range(2 * horizon + _VALIDATION_RUNS)))
    runs = series.filter(last_month - first_month >= horizon).withColumn(
        "lag", F.explode(lags)
    )
    origin_month = last_month - F.col("lag")
    runs = runs.withColumn("months_ahead", month_index("month_start") - origin_month)
    observed = F.when((F.col("months_ahead") <= 0) & F.col("is_open"), F.col("revenue"))

    fitted = _with_seasonal_index(
        _with_trend(runs.withColumn("known", observed), F.col("known"))
    )
    fitted = _with_trend(fitted, F.col("known") / F.col("seasonal_index"))
    trailing_year = F.when(F.col("months_ahead") > -12, F.col("known"))
    models = {
        "seasonal": F.nanvl(F.col("trend") * F.col("seasonal_index"), F.lit(0.0)),
        "robust": F.median(trailing_year).over(Window.partitionBy("category", "lag")),
    }
    forecasts = fitted.withColumns(
        {name: F.greatest(models[name], F.lit(0.0)) for name in models}
    )
    forecasts = forecasts.filter(F.col("months_ahead").between(1, horizon))

    scenarios = forecasts.withColumn("is_future", F.explode(F.lit([False, True])))
    relative_lag = F.col("lag") - F.when(F.col("is_future"), 0).otherwise(horizon)
    is_validation = relative_lag.between(
        horizon, horizon + _VALIDATION_RUNS - 1
    ) & F.col("is_open")
    is_validation &= origin_month - first_month >= 12
    scenarios = scenarios.join(
        _seasonal_skill(scenarios.filter(is_validation)), "is_future", "left"
    )
    # With no validation months, skill is null and the weight defaults to 1.
    weight = F.greatest(
        F.least(F.col("skill") / _SKILL_THRESHOLD, F.lit(1.0)), F.lit(0.0)
    )
    blend = weight * F.col("seasonal") + (1 - weight) * F.col("robust")
    actual = F.when(~F.col("is_future"), F.col("revenue"))
    results = scenarios.withColumns(
        {"actual_revenue": actual, "forecast_revenue": blend}
    )
    return results.filter(relative_lag == 0).select(
        "category", "month_start", "is_future", "actual_revenue", "forecast_revenue"
    )


def _seasonal_skill(validation: DataFrame) -> DataFrame:
    """Return a lower confidence bound on the seasonal model's relative error reduction.

    The robust model is the baseline. Forecast errors for the same month are correlated, so each
    month counts as one observation.
    """
    errors = (
        F.sum(F.abs(validation[name] - validation.revenue)).alias(name)
        for name in _MODELS
    )
    monthly_errors = validation.groupBy("is_future", "month_start").agg(*errors)
    error_reduction = F.col("robust") - F.col("seasonal")
    standard_error = F.coalesce(
        F.stddev(error_reduction) * F.sqrt(F.count("*")), F.lit(0.0)
    )
    skill = (F.sum(error_reduction) - _STANDARD_ERRORS * standard_error) / (
        F.sum("robust") + 1e-9
    )
    return monthly_errors.groupBy("is_future").agg(skill.alias("skill"))


def _with_trend(runs: DataFrame, level: Column) -> DataFrame:
    """Add ``trend``, a weighted least-squares linear fit to each series' non-null levels."""
    window = Window.partitionBy("category", "lag")
    time = F.col("months_ahead").cast("double")
    weight = F.when(level.isNotNull(), F.pow(F.lit(_MONTHLY_DECAY), -time))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    mean_time = weighted_mean(time)
    mean_level = weighted_mean(level)
    slope = F.try_divide(
        weighted_mean(time * level) - mean_time * mean_level,
        weighted_mean(time * time) - mean_time * mean_time,
    )
    slope = F.when(F.count(level).over(window) > 2, slope).otherwise(0.0)
    return runs.withColumn("trend", mean_level + slope * (time - mean_time))


def _with_seasonal_index(runs: DataFrame) -> DataFrame:
    """Add ``seasonal_index``, the observed-to-trend ratio per calendar month across categories."""
    window = Window.partitionBy("lag", F.month("month_start"))
    is_valid = F.isnotnull("known") & (F.col("trend") > 0)
    actual, expected = (
        F.sum(F.when(is_valid, F.col(c))).over(window) for c in ("known", "trend")
    )
    year = F.when(is_valid, F.year("month_start"))
    year_span = F.max(year).over(window) - F.min(year).over(window) + 1
    index = (year_span * F.try_divide(actual, expected) + _PRIOR_YEARS) / (
        year_span + _PRIOR_YEARS
    )
    return runs.withColumn("seasonal_index", F.coalesce(index, F.lit(1.0)))
