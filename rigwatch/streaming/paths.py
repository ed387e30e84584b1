"""End-to-end pipelines from raw messages to the serving layer: the cold path (lake) and hot path (live store)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import LOG_SNAPSHOT_TIME
from rigwatch.operators.joins import union_tables
from rigwatch.plans.serving.dashboard import aggregate_live_health
from rigwatch.plans.serving.history import platform_trends
from rigwatch.plans.warehouse.refresh import refresh_warehouse
from rigwatch.registry import job
from rigwatch.sources.catalog import Schema
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.lake import LakeFolder
from rigwatch.sources.live_store import DeviceStore
from rigwatch.streaming.ingest import start_lake_stream, start_live_store_stream
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.streaming.windows import extract_builds
from rigwatch.workspace import new_folder_path

# Replays use a separate schema so that they never overwrite the regular tables.
REPLAY_SCHEMA = "replay"


def summarise_fleet(live_health: DataFrame) -> DataFrame:
    """Return live totals per platform, plus a fleet-wide row that is always present."""
    platform_totals = aggregate_live_health(live_health, ["platform"]).withColumn(
        "summary_level", F.lit("platform")
    )
    fleet_totals = aggregate_live_health(live_health).withColumn(
        "summary_level", F.lit("fleet")
    )
    return union_tables(platform_totals, fleet_totals).select(
        "summary_level",
        "platform",
        "active_combos",
        "total_builds",
        "success_rate",
        "avg_duration_seconds",
        "band",
    )


@job
def messages_to_trends(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    today: date = LOG_SNAPSHOT_TIME.date(),
    schema: str = REPLAY_SCHEMA,
) -> DataFrame:
    """Run the cold path: stream the log into a lake, refresh the warehouse from it, and return the trends."""
    folder = folder or new_folder_path(spark, "cold_path")
    lake = LakeFolder(f"{folder}/lake")
    warehouse = Schema(spark, schema)
    await_queries(
        start_lake_stream(
            get_message_log(data_dir).stream(spark),
            lake,
            f"{folder}/checkpoint",
            AVAILABLE_NOW,
        )
    )
    return platform_trends(
        refresh_warehouse(lake, warehouse, warehouse, today).build_mart, today
    )


@job
def stream_dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = LOG_SNAPSHOT_TIME,
) -> DataFrame:
    """Run the hot path: stream the log into a live store, and aggregate it by platform and for the fleet.

    A replay writes all keys at once, so the end of a device's latest window determines whether it is live.
    """
    folder = folder or new_folder_path(spark, "hot_path")
    store = DeviceStore(spark, f"{folder}/live")
    builds = extract_builds(get_message_log(data_dir).stream(spark))
    await_queries(
        start_live_store_stream(
            builds, store, f"{folder}/checkpoint", AVAILABLE_NOW, clock=lambda: now
        )
    )
    return summarise_fleet(
        store.read(now).where(F.col("window_end") > now - store.lifetime)
    )
