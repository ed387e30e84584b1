"""Measure build latency from the broker to the live view, and detect when the view is stale.

The live job writes a receipt for every build it processes, including those dropped as late data.
The report left-joins the broker log to the receipts, so it also covers builds that the job never
processed. A stalled job writes nothing, so poll the report from a separate process.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import LOG_SNAPSHOT_TIME
from rigwatch.functions.rates import is_true
from rigwatch.functions.times import seconds_between, utc_now
from rigwatch.operators.codec import decode_events_of_type
from rigwatch.operators.joins import prepare_lookup, null_safe_join, union_tables
from rigwatch.registry import job
from rigwatch.schema import BUILD, TOPIC_PARTITION_KEY, MESSAGE_KEY
from rigwatch.sources.dataset import live_receipts, get_message_log
from rigwatch.sources.live_store import DeviceStore
from rigwatch.streaming.ingest import get_receipt_log, start_live_store_stream
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.streaming.windows import extract_builds
from rigwatch.workspace import eager_checkpoint, new_folder_path

SLOW_AFTER = timedelta(minutes=1)
STALE_AFTER = timedelta(minutes=5)
RECENT_WINDOW = timedelta(minutes=5)

DELIVERY_STATUSES = ("shown", "too_late", "missed", "waiting")

log = logging.getLogger(__name__)


def classify_build_delivery(
    messages: DataFrame, receipts: DataFrame, now: datetime
) -> DataFrame:
    """Return timestamped builds received by ``now``, with status (``fate``), ``picked_up_at`` and ``visible_at``.

    A build is ``shown`` as of the first attempt that wrote it to the view, or else ``too_late`` as of
    the first that dropped it. Without a completed attempt it is ``missed`` if the job has processed
    a later build in the same topic partition, and ``waiting`` otherwise.
    """
    received = messages.where(F.isnull("received_at") | (F.col("received_at") <= now))
    builds = decode_events_of_type(
        received, BUILD, ["timestamp"], keep=[*MESSAGE_KEY, "received_at"]
    )
    attempt = F.struct(
        is_true("too_late").alias("too_late"), "visible_at", "picked_up_at"
    )
    best_attempts = (
        receipts.where(F.col("visible_at") <= now)
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(attempt).alias("attempt"))
    )
    with_attempts = eager_checkpoint(
        null_safe_join(
            builds.dropna(subset="timestamp"), best_attempts, MESSAGE_KEY, "left"
        )
    )

    max_offsets = (
        with_attempts.dropna(subset="attempt")
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(F.max("msg_offset").alias("reached"))
    )
    status = (
        F.when(~F.col("attempt.too_late"), "shown")
        .when(F.col("attempt.too_late"), "too_late")
        .when(F.col("msg_offset") < F.col("reached"), "missed")
        .otherwise("waiting")
    )
    with_offsets = null_safe_join(
        with_attempts, prepare_lookup(max_offsets), TOPIC_PARTITION_KEY, "left"
    )
    return with_offsets.select(
        *MESSAGE_KEY,
        "received_at",
        "attempt.picked_up_at",
        "attempt.visible_at",
        status.alias("fate"),
    )


def build_freshness_report(
    messages: DataFrame,
    receipts: DataFrame,
    now: datetime,
    recent: timedelta = RECENT_WINDOW,
    slow_after: timedelta = SLOW_AFTER,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Report build counts by status, recent latency and a ``stale`` or ``slow`` alert, per topic and overall.

    Latency runs from arrival at the broker to the end of the attempt that set the status, clamped at
    zero; wait time is the part before pickup. Both cover builds processed in the ``recent`` period,
    including late ones, so an alert clears once the job catches up. A waiting build makes its topic
    slow and then stale. The view is also stale if it has not been updated within ``stale_after``.
    """

    def seconds_since_received(end_time: Column | str, condition: Column) -> Column:
        seconds = seconds_between("received_at", end_time)
        return F.when(condition, F.when(seconds < 0, 0.0).otherwise(seconds))

    status = F.col("fate")
    is_recent = F.col("visible_at") > now - recent
    aggregations = [
        F.count("*").alias("build_count"),
        *(
            F.count_if(status == name).alias(f"{name}_builds")
            for name in DELIVERY_STATUSES
        ),
        F.count_if(is_recent).alias("recent_builds"),
        F.avg(seconds_since_received("picked_up_at", is_recent)).alias(
            "avg_wait_seconds"
        ),
        F.avg(seconds_since_received("visible_at", is_recent)).alias(
            "avg_latency_seconds"
        ),
        F.max(seconds_since_received("visible_at", is_recent)).alias(
            "max_latency_seconds"
        ),
        F.max(seconds_since_received(F.lit(now), status == "waiting")).alias(
            "oldest_waiting_seconds"
        ),
        F.max(F.when(status == "shown", F.col("visible_at"))).alias("refreshed_at"),
    ]
    deliveries = classify_build_delivery(messages, receipts, now)
    topic_metrics = deliveries.groupBy(F.lit("topic").alias("scope"), "topic").agg(
        *aggregations
    )
    view_metrics = deliveries.agg(F.lit("view").alias("scope"), *aggregations)

    is_view_outdated = (F.col("scope") == "view") & F.coalesce(
        F.col("refreshed_at") < now - stale_after, F.lit(True)
    )
    is_stale = is_view_outdated | (
        F.col("oldest_waiting_seconds") > stale_after.total_seconds()
    )
    is_slow = (
        F.greatest("max_latency_seconds", "oldest_waiting_seconds")
        > slow_after.total_seconds()
    )
    return union_tables(topic_metrics, view_metrics).withColumn(
        "alert", F.when(is_stale, "stale").when(is_slow, "slow")
    )


def log_freshness_alerts(report: DataFrame) -> DataFrame:
    """Materialise a freshness report, log one warning per scope and alert type, and return the report."""
    report = eager_checkpoint(report)
    for scope, alert, count in (
        report.dropna(subset="alert").groupBy("scope", "alert").count().collect()
    ):
        log.warning(
            "live freshness: %s for %s",
            alert,
            "the whole view" if scope == "view" else f"{count} topic(s)",
        )
    return report


@job
def stream_live_freshness(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = LOG_SNAPSHOT_TIME,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Run the live job on the log with receipts enabled, and report the measured build latency.

    The clock starts at ``now`` and advances in real time. A retained log is a backlog, so a build's
    wait time is its age at job start, and the rest of its latency is processing time.
    """
    folder = folder or new_folder_path(spark, "freshness")
    clock_offset = utc_now() - now

    def clock() -> datetime:
        return utc_now() - clock_offset

    source = get_message_log(data_dir)
    store = DeviceStore(spark, f"{folder}/live")
    builds = extract_builds(source.stream(spark))
    receipts = get_receipt_log(spark, f"{folder}/receipts")
    await_queries(
        start_live_store_stream(
            builds,
            store,
            f"{folder}/checkpoint",
            AVAILABLE_NOW,
            clock=clock,
            receipts=receipts,
        )
    )
    return log_freshness_alerts(
        build_freshness_report(
            source.read(spark), receipts.read(), clock(), stale_after=stale_after
        )
    )


@job
def recorded_live_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOG_SNAPSHOT_TIME,
    recent: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Report live view freshness as of ``now`` from a long-running live job's exported receipts."""
    messages = get_message_log(data_dir).read(spark)
    return log_freshness_alerts(
        build_freshness_report(messages, live_receipts(spark, data_dir), now, recent)
    )
