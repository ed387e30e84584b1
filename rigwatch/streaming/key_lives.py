"""Track when devices enter the live view and when they expire from it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import KEY_TTL, LOG_SNAPSHOT_TIME
from rigwatch.functions.times import MICROSECOND, shift_timestamp
from rigwatch.operators.codec import decode_events_of_type
from rigwatch.operators.joins import union_tables
from rigwatch.operators.sessions import aggregate_time_slots, with_session_start
from rigwatch.registry import job
from rigwatch.schema import BUILD, DEVICE_KEY
from rigwatch.sources.dataset import get_message_log
from rigwatch.streaming.carry import StatefulStream, OutputAndState
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.workspace import eager_checkpoint, new_folder_path


class KeyLifetimes(StatefulStream):
    """Track the sessions during which each device's key is live, using broker receive times.

    Every timestamped build resets its device key's TTL to ``lifetime``. A build received at or after
    expiry starts a new session. The state holds the unexpired keys, mirroring the live store.
    Batches must arrive in ``received_at`` order.
    """

    state_schema = "platform string, hardware string, live_from timestamp, expires_at timestamp, build_count bigint"
    output_schema = state_schema
    output_keys = (*DEVICE_KEY, "live_from")

    def __init__(self, spark: SparkSession, path: str, lifetime: timedelta = KEY_TTL):
        super().__init__(spark, path)
        self._lifetime = lifetime

    def lives(self, now: datetime) -> DataFrame:
        """Return all key sessions so far, flagging those still live at ``now``."""
        return self.tables().output.withColumn("still_live", F.col("expires_at") > now)

    def live_keys(self, now: datetime) -> DataFrame:
        """Return the keys that are in the live view at ``now``."""
        return self.tables().state.where(F.col("expires_at") > now)

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return one key write per timestamped build, regardless of the build's age."""
        builds = decode_events_of_type(
            messages, BUILD, ["timestamp", *DEVICE_KEY], keep=["received_at"]
        )
        return builds.where(F.isnotnull("timestamp")).drop("timestamp")

    def step(self, batch: DataFrame, state: DataFrame) -> OutputAndState:
        """Emit the sessions that the batch started or extended, and evict expired keys from the state."""
        writes = aggregate_time_slots(
            batch,
            DEVICE_KEY,
            "received_at",
            self._lifetime,
            F.count("*").alias("build_count"),
        )
        previous_sessions = state.select(
            *DEVICE_KEY,
            F.col("live_from").alias("first_ts"),
            shift_timestamp("expires_at", -self._lifetime).alias("last_ts"),
            "build_count",
        )
        sessionised = with_session_start(
            union_tables(writes, previous_sessions),
            DEVICE_KEY,
            self._lifetime - MICROSECOND,
        )
        sessions = eager_checkpoint(
            sessionised.groupBy(
                *DEVICE_KEY, F.col("session_start").alias("live_from")
            ).agg(
                shift_timestamp(F.max("last_ts"), self._lifetime).alias("expires_at"),
                F.sum("build_count").alias("build_count"),
                (F.count("slot") > 0).alias("renewed"),
            )
        )
        max_received_at = sessions.agg(
            shift_timestamp(F.max("expires_at"), -self._lifetime)
        ).scalar()
        return OutputAndState(
            sessions.where("renewed"),
            sessions.where(F.col("expires_at") > max_received_at),
        )


@job
def stream_live_key_expiry(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = LOG_SNAPSHOT_TIME,
    lifetime: timedelta = KEY_TTL,
) -> DataFrame:
    """Stream the log and record when each device entered the live view and when it expired or will expire."""
    tracker = KeyLifetimes(
        spark, folder or new_folder_path(spark, "key_lives"), lifetime
    )
    await_queries(tracker.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW))
    return tracker.lives(now)
