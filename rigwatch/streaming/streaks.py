"""Alert when a device fails several builds in a row, and clear the alert at its next success."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.rates import is_true, sum_or_zero, sum_where
from rigwatch.functions.times import SECOND, period_index
from rigwatch.operators.codec import decode_events_of_type
from rigwatch.operators.joins import union_tables
from rigwatch.operators.ranking import get_top_rows_per_group
from rigwatch.operators.running import (
    running_sum,
    sequence_slice,
    with_running_aggregates,
)
from rigwatch.registry import job
from rigwatch.schema import ARRIVAL_ORDER, BUILD, DEVICE_KEY
from rigwatch.sources.dataset import get_message_log
from rigwatch.streaming.carry import StatefulStream, OutputAndState
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.workspace import eager_checkpoint, new_folder_path

ALERT_THRESHOLD = 3

_STREAK_KEY = (*DEVICE_KEY, "streak")


class FailureStreaks(StatefulStream):
    """Track failure streak alerts per device from builds in arrival order. An unknown outcome counts as a failure.

    The state has one row per device: its number of cleared alerts, and the failures since its last success.
    """

    state_schema = "platform string, hardware string, cleared_alerts bigint, open_failures bigint, raised_at timestamp"
    output_schema = """
        platform string, hardware string, alert_number bigint, raised_at timestamp, failed_builds bigint,
        cleared_at timestamp
    """
    output_keys = (*DEVICE_KEY, "alert_number")

    def __init__(
        self, spark: SparkSession, path: str, alert_after: int = ALERT_THRESHOLD
    ):
        super().__init__(spark, path)
        self._alert_after = alert_after

    def alerts(self) -> DataFrame:
        """Return the latest state of each alert."""
        return self.tables().output

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Decode build events, including those without an event timestamp."""
        builds = decode_events_of_type(
            messages, BUILD, [*DEVICE_KEY, "success"], keep=ARRIVAL_ORDER
        )
        return builds.withColumn("success", is_true("success"))

    def step(self, batch: DataFrame, state: DataFrame) -> OutputAndState:
        """Emit the alerts that the batch opened, extended or cleared."""
        streaks = eager_checkpoint(self._streaks(_with_streak_number(batch), state))
        is_alert = F.isnotnull("raised_at")
        is_open = F.isnull("cleared_at")

        alert_streaks = streaks.where(is_alert | (F.col("cleared_alerts") > 0))
        aggregations = {
            "alert_number": running_sum(
                F.col("cleared_alerts") + is_alert.cast("bigint")
            )
        }
        numbered = with_running_aggregates(
            alert_streaks,
            DEVICE_KEY,
            ["streak"],
            sequence_slice("streak"),
            aggregations,
        )

        next_state = streaks.groupBy(*DEVICE_KEY).agg(
            (F.sum("cleared_alerts") + F.count_if(is_alert & ~is_open)).alias(
                "cleared_alerts"
            ),
            sum_where(is_open, "failed_builds").alias("open_failures"),
            F.max(F.when(is_open, F.col("raised_at"))).alias("raised_at"),
        )
        return OutputAndState(numbered.where(is_alert & F.col("changed")), next_state)

    def _streaks(self, builds: DataFrame, state: DataFrame) -> DataFrame:
        """Return one row per failure streak, with the success that ends it. Streak 0 continues from the state."""
        first_failures = get_top_rows_per_group(
            builds.where(~F.col("success")),
            _STREAK_KEY,
            ARRIVAL_ORDER,
            self._alert_after,
        )
        combined = union_tables(
            builds.select(*_STREAK_KEY, "success", "received_at"),
            first_failures.select(
                *_STREAK_KEY, F.col("received_at").alias("early_failure")
            ),
            state.withColumn("streak", F.lit(0)),
        )
        previous_failures = sum_or_zero("open_failures")
        threshold_index = (self._alert_after - 1 - previous_failures).try_cast("int")
        threshold_reached_at = F.get(
            F.sort_array(F.collect_list("early_failure")), threshold_index
        )
        return combined.groupBy(*_STREAK_KEY).agg(
            sum_or_zero("cleared_alerts").alias("cleared_alerts"),
            F.coalesce(F.max("raised_at"), threshold_reached_at).alias("raised_at"),
            (previous_failures + F.count_if(~F.col("success"))).alias("failed_builds"),
            F.max(F.when(F.col("success"), F.col("received_at"))).alias("cleared_at"),
            (F.count("success") > 0).alias("changed"),
        )


def _with_streak_number(builds: DataFrame) -> DataFrame:
    """Add ``streak``, the device's count of preceding successes, which can be computed in parallel slices."""
    aggregations = {"streak": running_sum(F.col("success").cast("bigint"))}
    time_slice = period_index("received_at", SECOND)
    return eager_checkpoint(
        with_running_aggregates(
            eager_checkpoint(builds),
            DEVICE_KEY,
            ARRIVAL_ORDER,
            time_slice,
            aggregations,
            include_current=False,
        )
    )


@job
def stream_failure_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    alert_after: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Open an alert when a device fails ``alert_after`` builds in a row, and clear it at its next success."""
    streaks = FailureStreaks(
        spark, folder or new_folder_path(spark, "failure_streaks"), alert_after
    )
    await_queries(streaks.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW))
    return streaks.alerts()
