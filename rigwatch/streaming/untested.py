"""Alert on successful builds that have no test run by their deadline."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import ALLOWED_LATENESS, LOG_SNAPSHOT_TIME
from rigwatch.functions.times import period_index, shift_timestamp
from rigwatch.operators.codec import decode_events
from rigwatch.operators.joins import union_tables
from rigwatch.operators.sessions import aggregate_time_slots
from rigwatch.registry import job
from rigwatch.schema import BUILD, DEVICE_KEY, TEST_RUN
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.messages import MessageFolder
from rigwatch.streaming.carry import StatefulStream, OutputAndState
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.workspace import eager_checkpoint, new_folder_path

TEST_DEADLINE = timedelta(minutes=30)

_CLOCK_KIND = "clock"
_DETAIL_COLUMNS = (*DEVICE_KEY, "commit_sha")


class UntestedBuilds(StatefulStream):
    """Append one alert per untested build once its deadline and the allowed lateness have passed.

    Broker receive times advance the clock, so a device whose own clock runs a year ahead cannot
    trigger every alert. The state holds three kinds of row: pending builds, test runs that could
    match a build yet to arrive, and the clock. A build that has already expired on arrival is
    ignored, which also prevents a redelivered build from alerting twice.
    """

    state_schema = """
        kind string, build_id string, timestamp timestamp, platform string, hardware string, commit_sha string
    """
    output_schema = """
        event_id string, build_ts timestamp, platform string, hardware string, commit_sha string, deadline timestamp
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = TEST_DEADLINE,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, path)
        self._spark = spark
        self._ticks = f"{path}/ticks"
        self._within = within
        self._lateness = lateness

    def tick(self, now: datetime) -> None:
        """Advance the clock to ``now`` in the next batch, which must also include all messages received by then.

        An idle farm sends no messages to advance the clock, so call this periodically as a heartbeat.
        """
        heartbeat = self._spark.range(1, numPartitions=1).select(
            F.lit(now).alias("received_at")
        )
        MessageFolder(self._ticks).send(heartbeat)

    def alerts(self) -> DataFrame:
        """Return the alerts appended so far."""
        return self.tables().output

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Decode all messages and heartbeats, since each advances the clock.

        Only test runs and successful builds get a ``build_id``.
        """
        heartbeats = MessageFolder(f"{self._ticks}/*.parquet", pattern=None).stream(
            self._spark
        )
        fields = [
            "event_type",
            "event_id",
            "build_event_id",
            "success",
            "timestamp",
            *_DETAIL_COLUMNS,
        ]
        is_test_run = F.col("event_type") == TEST_RUN
        is_successful_build = (F.col("event_type") == BUILD) & F.col("success")
        build_id = F.when(is_test_run, F.col("build_event_id")).when(
            is_successful_build, F.col("event_id")
        )
        return decode_events(
            messages.unionByName(heartbeats), fields, keep=["received_at"]
        ).select(
            F.col("event_type").alias("kind"),
            build_id.alias("build_id"),
            "timestamp",
            *_DETAIL_COLUMNS,
            "received_at",
        )

    def step(self, batch: DataFrame, state: DataFrame) -> OutputAndState:
        """Drop tested builds, and emit alerts for untested builds that have expired."""
        batch = eager_checkpoint(batch)
        previous_clock = _filter_by_kind(state, _CLOCK_KIND).select("timestamp")
        receive_times = previous_clock.union(batch.select("received_at"))
        current_clock = eager_checkpoint(
            receive_times.agg(F.max("timestamp").alias("timestamp"))
        )

        new_events = batch.dropna(subset=["build_id", "timestamp"]).drop("received_at")
        events = state.unionByName(
            new_events.where(~self._is_judged("timestamp", previous_clock.scalar()))
        )
        runs = self._deciding_runs(_filter_by_kind(events, TEST_RUN))
        untested = eager_checkpoint(
            self._without_runs(_filter_by_kind(events, BUILD).distinct(), runs)
        )

        is_expired = self._is_judged("timestamp", current_clock.scalar())
        next_state = union_tables(
            untested.where(~is_expired),
            runs.where(~is_expired),
            current_clock.withColumn("kind", F.lit(_CLOCK_KIND)),
        )
        return OutputAndState(self._as_alerts(untested.where(is_expired)), next_state)

    def _deciding_runs(self, runs: DataFrame) -> DataFrame:
        """Keep only the first and last run per build id and time slot, however many a soak test sends.

        A build's test window spans two slots. It was tested if the last run of its own slot or the
        first run of the next one falls in that window; ``slot`` is the join key to the build's slot.
        """
        boundary_runs = F.array(
            F.struct("slot", F.col("last_ts").alias("timestamp")),
            F.struct(
                (F.col("slot") - 1).alias("slot"), F.col("first_ts").alias("timestamp")
            ),
        )
        keys = ["kind", "build_id"]
        return aggregate_time_slots(runs, keys, "timestamp", self._within).select(
            *keys, F.inline(boundary_runs)
        )

    def _without_runs(self, builds: DataFrame, runs: DataFrame) -> DataFrame:
        join_conditions = [
            F.col("run.build_id") == F.col("build.build_id"),
            F.col("run.slot") == period_index("build.timestamp", self._within),
            F.col("run.timestamp").between(
                F.col("build.timestamp"),
                shift_timestamp("build.timestamp", self._within),
            ),
        ]
        return builds.alias("build").join(
            runs.alias("run"), join_conditions, "left_anti"
        )

    def _is_judged(self, timestamp_col: str, clock: Column) -> Column:
        """Return whether ``clock`` is past the deadline plus allowed lateness; false if ``clock`` is null."""
        return F.coalesce(
            shift_timestamp(timestamp_col, self._within + self._lateness) < clock,
            F.lit(False),
        )

    def _as_alerts(self, builds: DataFrame) -> DataFrame:
        return builds.select(
            F.col("build_id").alias("event_id"),
            F.col("timestamp").alias("build_ts"),
            *_DETAIL_COLUMNS,
            shift_timestamp("timestamp", self._within).alias("deadline"),
        )


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(F.col("kind") == kind)


@job
def stream_untested_builds(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = LOG_SNAPSHOT_TIME,
) -> DataFrame:
    """Raise an alert for each successful build with no test run in the following 30 minutes.

    The log is assumed to be complete up to ``now``. Return the alerts table as written.
    """
    monitor = UntestedBuilds(spark, folder or new_folder_path(spark, "untested_builds"))
    monitor.tick(now)
    await_queries(monitor.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW))
    return monitor.alerts()
