"""Compute trailing-window metrics from daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_trailing_window(daily_df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Explode each row over its own date and the next ``days`` days, recording the offset in ``days_ago``.

    Grouping the result by date gives trailing windows. Unlike a window frame, this needs no
    per-group sort and also covers dates that have no input rows.
    """
    exploded = daily_df.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    return exploded.withColumn(date_col, F.date_add(date_col, "days_ago"))
