"""Audit message delivery for lost, late and out-of-order messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import ALLOWED_LATENESS
from rigwatch.functions.times import seconds_between
from rigwatch.operators.codec import decode_events
from rigwatch.operators.percentiles import exact_percentiles
from rigwatch.operators.running import (
    running_max,
    sequence_slice,
    with_running_aggregates,
)
from rigwatch.registry import job
from rigwatch.schema import ARRIVAL_ORDER, TOPIC_PARTITION_KEY
from rigwatch.sources.dataset import get_message_log
from rigwatch.workspace import eager_checkpoint


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two messages in a topic partition."""
    with_previous = _with_preceding_max(
        messages.select(*ARRIVAL_ORDER), F.struct("msg_offset", "received_at")
    )
    prev_offset = F.col("before.msg_offset")
    offset = F.col("msg_offset")
    return with_previous.where(offset > prev_offset + 1).select(
        *TOPIC_PARTITION_KEY,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("before.received_at").alias("received_before"),
        F.col("received_at").alias("received_after"),
    )


def compute_lag_stats(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return each topic's event-to-broker lag and counts of events that are out of order within their partition."""
    events = eager_checkpoint(
        decode_events(messages, ["timestamp"], keep=ARRIVAL_ORDER).where(
            F.isnotnull("timestamp")
        )
    )
    lag = seconds_between("timestamp", "received_at")
    out_of_order_seconds = seconds_between("timestamp", "before")
    count_conditions = {
        "ahead_count": lag < 0,
        "late_count": lag > lateness.total_seconds(),
        "out_of_order_count": out_of_order_seconds > 0,
        "far_behind_count": out_of_order_seconds > lateness.total_seconds(),
    }
    percentiles = {"p50_lag_seconds": 0.5, "p95_lag_seconds": 0.95}
    with_lag = _with_preceding_max(events, F.col("timestamp")).withColumn("lag", lag)
    topic_stats = exact_percentiles(
        with_lag, ["topic"], "lag", percentiles, counts=count_conditions
    )
    return topic_stats.select(
        "topic",
        F.col("row_count").alias("message_count"),
        *percentiles,
        *count_conditions,
    )


def _with_preceding_max(messages: DataFrame, value: Column) -> DataFrame:
    """Add ``before``, the maximum of ``value`` over all lower offsets in the same topic partition."""
    aggregates = {"before": running_max(value)}
    return with_running_aggregates(
        messages,
        TOPIC_PARTITION_KEY,
        ["msg_offset"],
        sequence_slice("msg_offset"),
        aggregates,
        include_current=False,
    )


@job
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the message log, which indicate lost events."""
    return find_offset_gaps(get_message_log(data_dir).read(spark))


@job
def delivery_lag_profile(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Measure lag and out-of-order delivery per topic, to check whether the watermark delay is long enough."""
    return compute_lag_stats(get_message_log(data_dir).read(spark), lateness)
