"""Group related build failures into incidents, so that each root cause raises a single alert."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.functions.times import period_index
from rigwatch.operators.components import connected_components
from rigwatch.operators.joins import prepare_lookup
from rigwatch.operators.sessions import aggregate_time_slots, with_session_start
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

MAX_LINK_GAP = timedelta(minutes=5)


def assign_incidents(builds: DataFrame, within: timedelta = MAX_LINK_GAP) -> DataFrame:
    """Assign each failed build to an incident, identified by the incident's minimum event id.

    Failures are linked if they share an id, or share a commit or a device and are at most ``within``
    apart. To avoid materializing those pairs, failures are sessionized into bursts per commit and per
    device. Connected components then runs on the much smaller graph of bursts linked by shared builds.
    """
    failures = builds.where(~F.col("success")).dropna(subset=["event_id", "build_ts"])
    distinct_failures = eager_checkpoint(
        failures.select("event_id", "build_ts", "commit_sha", *DEVICE_KEY).distinct()
    )
    memberships = eager_checkpoint(_assign_failure_bursts(distinct_failures, within))
    failed_builds = eager_checkpoint(
        memberships.groupBy("event_id").agg(
            F.min("burst").alias("node"),
            F.min("build_ts").alias("first_ts"),
            F.max("build_ts").alias("last_ts"),
        )
    )
    components = connected_components(
        memberships.join(failed_builds, "event_id").select("burst", "node")
    )
    build_components = failed_builds.join(
        prepare_lookup(components), "node", "left"
    ).select(
        "event_id",
        "first_ts",
        "last_ts",
        F.coalesce("component", "node").alias("component"),
    )
    incidents = build_components.groupBy("component").agg(
        F.min("event_id").alias("incident_id"),
        F.count("*").alias("incident_builds"),
        F.min("first_ts").alias("started_at"),
        F.max("last_ts").alias("ended_at"),
    )
    return (
        build_components.select("event_id", "component")
        .join(prepare_lookup(incidents), "component")
        .drop("component")
    )


def _assign_failure_bursts(failures: DataFrame, within: timedelta) -> DataFrame:
    """Map each failure to its bursts, identified by their minimum event id. An isolated failure is its own burst."""
    # A cause key is a commit (one column) or a device (two columns). Keys containing a null do not link failures.
    cause_keys = F.filter(
        F.array(F.array("commit_sha"), F.array(*DEVICE_KEY)),
        lambda key: F.forall(key, F.isnotnull),
    )
    by_cause = failures.select(
        "event_id", "build_ts", F.explode_outer(cause_keys).alias("cause")
    )

    slots = aggregate_time_slots(
        by_cause.dropna(subset="cause"),
        ["cause"],
        "build_ts",
        within,
        F.min("event_id").alias("burst"),
    )
    bursts = with_session_start(slots, ["cause"], within).select(
        "cause",
        "slot",
        F.min("burst")
        .over(Window.partitionBy("cause", "session_start"))
        .alias("burst"),
    )
    return (
        by_cause.withColumn("slot", period_index("build_ts", within))
        .join(bursts, ["cause", "slot"], "left")
        .select("event_id", "build_ts", F.coalesce("burst", "event_id").alias("burst"))
    )


@job
def failure_incident_clusters(
    spark: SparkSession, data_dir: str, within: timedelta = MAX_LINK_GAP
) -> DataFrame:
    """Group failed builds that share a commit or a device at about the same time into incidents."""
    return assign_incidents(read_staged_builds(spark, data_dir), within)
