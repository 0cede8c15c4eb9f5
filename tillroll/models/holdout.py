"""Time-based holdout split: evaluate models on the most recent rows to mirror production use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.calendar import get_date_range

HOLDOUT_DAYS = 180


def mark_holdout(df: DataFrame, time_col: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``is_holdout``, flagging rows in the `days`-day window that ends on the latest date."""
    _, last_date = get_date_range(df, time_col)
    age_days = F.datediff(F.lit(last_date).cast("date"), time_col)
    return df.withColumn("is_holdout", F.coalesce(age_days < days, F.lit(False)))
