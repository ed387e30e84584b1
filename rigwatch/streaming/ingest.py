"""The main streaming job: append every event to the lake and upsert build metrics into the live store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigwatch.defaults import (
    LAKE_TRIGGER,
    ALLOWED_LATENESS,
    LIVE_TRIGGER,
    LOG_SNAPSHOT_TIME,
)
from rigwatch.functions.columns import alias_columns
from rigwatch.functions.hashes import KEY_PREFIX, parse_health_fields
from rigwatch.functions.times import MINUTE, period_end, utc_date, utc_now, utc_text
from rigwatch.operators.codec import decode_events
from rigwatch.operators.joins import prepare_lookup, null_safe_join, union_tables
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY, MESSAGE_KEY, RECEIPT_SCHEMA
from rigwatch.sources.catalog import Schema
from rigwatch.sources.dataset import live_hashes, get_message_log
from rigwatch.sources.lake import Lake, LakeFolder, LakeTable
from rigwatch.sources.live_store import DeviceStore, HashStore, LiveStore
from rigwatch.sources.messages import Broker
from rigwatch.sources.versions import BatchLog
from rigwatch.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    foreach_batch_sink,
    await_queries,
    start_stream,
)
from rigwatch.streaming.windows import aggregate_minute_build_health, extract_builds
from rigwatch.workspace import eager_checkpoint, new_folder_path, make_unique_name

LAKE_SCHEMA = "lake"

Clock = Callable[[], datetime]


@dataclass(frozen=True)
class IngestSettings:
    """Source, sink and trigger settings for the ingest job. Key TTL is configured on the store."""

    source: Broker
    lake: Lake
    live_store: LiveStore
    checkpoints: str
    lake_trigger: Trigger = LAKE_TRIGGER
    live_trigger: Trigger = LIVE_TRIGGER
    lateness: timedelta = ALLOWED_LATENESS
    max_clock_lead: timedelta | None = None
    clock: Clock = utc_now
    receipts: BatchLog | None = None


def start_lake_stream(
    messages: DataFrame, lake: Lake, checkpoint: str, trigger: Trigger = LAKE_TRIGGER
) -> StreamingQuery:
    """Append one typed row per message to the lake, including late, duplicate and malformed messages."""
    return start_stream(*lake.sink(decode_events(messages)), checkpoint, trigger)


def start_live_store_stream(
    builds: DataFrame,
    store: LiveStore,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    lateness: timedelta = ALLOWED_LATENESS,
    clock: Clock = utc_now,
    receipts: BatchLog | None = None,
) -> StreamingQuery:
    """Upsert the one-minute windows updated by each micro-batch of builds into the live store.

    Builds are windowed by ``tracked_at``. With the clock skew guard enabled, a future-dated build
    counts at its arrival time, so it cannot pin its device to a window that no later build could replace.

    With ``receipts``, every build also bypasses the watermark unaggregated and gets a receipt recording
    when its batch started and when the upsert finished. A build is marked too late if the batch did
    not update its window.
    """
    builds = builds.withColumn("timestamp", F.col("tracked_at"))
    minute_health = aggregate_minute_build_health(builds, store.keys(), lateness)
    if receipts is None:
        upsert_sink = foreach_batch_sink(lambda batch, _: store.upsert(batch, clock()))
        return start_stream(minute_health, upsert_sink, checkpoint, trigger, "update")

    def upsert_with_receipts(batch: DataFrame, batch_id: int) -> None:
        picked_up_at = clock()
        rows = eager_checkpoint(batch)
        is_aggregate = F.isnotnull("build_count")
        store.upsert(rows.where(is_aggregate), clock())
        timestamps = {"picked_up_at": F.lit(picked_up_at), "visible_at": F.lit(clock())}
        open_windows = (
            rows.where(is_aggregate)
            .select("window_end", F.lit(False).alias("too_late"))
            .distinct()
        )
        receipt_rows = rows.where(~is_aggregate).join(
            prepare_lookup(open_windows), "window_end", "left"
        )
        receipts.write(
            receipt_rows.fillna({"too_late": True}).withColumns(timestamps), batch_id
        )

    build_keys = builds.select(
        *MESSAGE_KEY, period_end("timestamp", MINUTE).alias("window_end")
    )
    return start_stream(
        union_tables(minute_health, build_keys),
        foreach_batch_sink(upsert_with_receipts),
        checkpoint,
        trigger,
        "update",
    )


def get_receipt_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the live job's receipt log at ``path``."""
    return BatchLog(spark, path, RECEIPT_SCHEMA)


def run_ingest(spark: SparkSession, settings: IngestSettings) -> None:
    """Run the lake and live store streams until both finish or either fails.

    They are separate queries with separate checkpoints, so a slow lake never delays the live view
    and each resumes from its own offsets.
    """
    messages = settings.source.stream(spark)
    lake_query = start_lake_stream(
        messages, settings.lake, f"{settings.checkpoints}/lake", settings.lake_trigger
    )
    try:
        live_query = start_live_store_stream(
            extract_builds(messages, settings.max_clock_lead),
            settings.live_store,
            f"{settings.checkpoints}/live",
            settings.live_trigger,
            settings.lateness,
            settings.clock,
            settings.receipts,
        )
        await_queries(lake_query, live_query)
    finally:
        lake_query.stop()


def summarise_daily_arrivals(events: DataFrame) -> DataFrame:
    """Return the row count, distinct id count and time range per date, event type and platform."""
    return events.groupBy(
        utc_date("timestamp").alias("event_date"), "event_type", "platform"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_ids"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


@job
def stream_ingest_fanout(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = LOG_SNAPSHOT_TIME,
) -> DataFrame:
    """Stream the log into a lake and a live store, and return the live rows with each device's lake row count."""
    folder = folder or new_folder_path(spark, "ingest")
    lake = LakeFolder(f"{folder}/lake")
    store = DeviceStore(spark, f"{folder}/live")
    source = get_message_log(data_dir)
    checkpoints = f"{folder}/checkpoints"
    run_ingest(
        spark,
        IngestSettings(
            source,
            lake,
            store,
            checkpoints,
            AVAILABLE_NOW,
            AVAILABLE_NOW,
            clock=lambda: now,
        ),
    )

    live_health = (
        store.read(now)
        .drop("written_at")
        .withColumn("window_end", utc_text("window_end"))
    )
    return null_safe_join(
        live_health,
        lake.read(spark).groupBy(*DEVICE_KEY).agg(F.count("*").alias("lake_rows")),
        DEVICE_KEY,
    )


@job
def stream_raw_lake(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the log into a lake folder, one typed row per message, and read the lake back."""
    folder = folder or new_folder_path(spark, "raw_lake")
    lake = LakeFolder(f"{folder}/lake")
    await_queries(
        start_lake_stream(
            get_message_log(data_dir).stream(spark),
            lake,
            f"{folder}/checkpoint",
            AVAILABLE_NOW,
        )
    )
    return lake.read(spark)


@job
def stream_raw_table(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream the log into a catalog table, and summarise that table by date, type and platform.

    The table's files are stored in the job's folder. If ``table`` is omitted, a unique name is generated.
    """
    if table and not folder and spark.catalog.tableExists(table):
        # With a new checkpoint, Spark would skip the first batches as already committed to the table.
        raise ValueError(
            f"{table} already exists; pass the folder of the job that has been filling it"
        )
    folder = folder or new_folder_path(spark, "raw_table")
    if table is None:
        schema = Schema(spark, LAKE_SCHEMA)
        schema.create()
        table = schema.qualified(make_unique_name("fleet_events"))
    lake = LakeTable(table, table_format, f"{folder}/table")
    await_queries(
        start_lake_stream(
            get_message_log(data_dir).stream(spark),
            lake,
            f"{folder}/checkpoint",
            AVAILABLE_NOW,
        )
    )
    return summarise_daily_arrivals(lake.read(spark))


@job
def stream_live_store_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = LOG_SNAPSHOT_TIME,
) -> DataFrame:
    """Stream the log into a copy of the key-value store, and return each live key with its upsert action."""
    folder = folder or new_folder_path(spark, "live_upsert")
    store = HashStore(spark, f"{folder}/store", evict=False)
    if not store.exists():
        store.load(live_hashes(spark, data_dir))
    builds = extract_builds(get_message_log(data_dir).stream(spark))
    await_queries(
        start_live_store_stream(
            builds, store, f"{folder}/checkpoint", AVAILABLE_NOW, clock=lambda: now
        )
    )

    live_keys = store.read().where(F.col("store_key").startswith(KEY_PREFIX))
    return live_keys.select(
        "store_key", *alias_columns(parse_health_fields()), "action"
    )
