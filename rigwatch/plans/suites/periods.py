"""Helpers for period-over-period comparisons, such as week over week."""

from datetime import date

from pyspark.sql import DataFrame

from rigwatch.functions.times import DAY
from rigwatch.plans.warehouse.staging import RUNS


def filter_last_two_periods(runs: DataFrame, today: date, days: int) -> DataFrame:
    """Return runs from ``today - days`` to ``today``, flagged ``is_recent``, and from the prior period of equal length."""
    runs_in_range = runs.where(RUNS.between(today - (2 * days + 1) * DAY, today))
    return runs_in_range.withColumn("is_recent", RUNS.since(today, days))
