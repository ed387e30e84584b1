"""Detect device clock skew by comparing event timestamps with broker receive times."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import ALLOWED_LATENESS
from rigwatch.functions.times import seconds_between
from rigwatch.operators.codec import decode_events
from rigwatch.operators.percentiles import exact_percentiles
from rigwatch.registry import job
from rigwatch.schema import BUILD, DEVICE_KEY
from rigwatch.sources.dataset import get_message_log


def compute_clock_skew(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute clock skew per device as event time minus receive time; negative means behind.

    The median indicates a persistent clock offset. ``blinding_builds`` counts builds timestamped more
    than ``lateness`` ahead: each advances the streaming watermark past the current time, causing
    on-time builds from all devices to be dropped as late.
    """
    events = decode_events(
        messages, ["event_type", "timestamp", *DEVICE_KEY], keep=["received_at"]
    )
    with_skew = events.where(F.isnotnull("timestamp")).withColumn(
        "lead", seconds_between("received_at", "timestamp")
    )
    percentiles = {"median_lead_seconds": 0.5, "max_lead_seconds": 1.0}
    count_conditions = {
        "ahead_count": F.col("lead") > 0,
        "blinding_builds": (F.col("event_type") == BUILD)
        & (F.col("lead") > lateness.total_seconds()),
    }
    device_stats = exact_percentiles(
        with_skew, DEVICE_KEY, "lead", percentiles, count_conditions
    )
    return device_stats.select(
        *DEVICE_KEY,
        F.col("row_count").alias("message_count"),
        *percentiles,
        *count_conditions
    )


@job
def device_clock_offsets(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find devices whose clocks run ahead, and which of them can cause the stream to drop on-time builds."""
    return compute_clock_skew(get_message_log(data_dir).read(spark), lateness)
