"""Sessionize streaming builds by branch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.defaults import ALLOWED_LATENESS
from rigwatch.functions.rates import is_true
from rigwatch.functions.times import period_start, shift_timestamp
from rigwatch.operators.joins import prepare_lookup
from rigwatch.operators.sessions import with_session_start
from rigwatch.registry import job
from rigwatch.schema import BUILD
from rigwatch.sources.dataset import get_message_log
from rigwatch.streaming.carry import StatefulStream, OutputAndState
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.streaming.windows import extract_events, aggregate_windows
from rigwatch.workspace import eager_checkpoint, new_folder_path

SESSION_GAP = timedelta(minutes=10)

_WINDOW_KEY = ["branch", "window_start"]


class BranchSessions(StatefulStream):
    """Groups each branch's builds into sessions, split by inactivity longer than ``gap``.

    The main branch's session may never close, and Spark's session window would hold all its commits
    in one row. Instead, the stream pre-aggregates builds by branch, commit and tumbling window, and
    each micro-batch merges these partial aggregates into sessions. Once no build within the allowed
    lateness can extend a session, it is emitted and its partial aggregates are evicted from state.
    """

    state_schema = """
        branch string, window_start timestamp, commit_sha string, first_ts timestamp, last_ts timestamp,
        builds bigint, failures bigint, tracked_at timestamp, session_start timestamp
    """
    output_schema = """
        branch string, first_build_ts timestamp, last_build_ts timestamp, build_count bigint, failed_builds bigint,
        commit_count bigint
    """
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = SESSION_GAP,
        lateness: timedelta = ALLOWED_LATENESS,
        max_clock_lead: timedelta | None = None,
    ):
        super().__init__(spark, path)
        self._gap = gap
        self._lateness = lateness
        self._max_clock_lead = max_clock_lead

    def sessions(self) -> DataFrame:
        """Return all sessions, both closed and open."""
        closed_sessions, open_partials = self.tables()
        return closed_sessions.unionByName(_summarise_sessions(open_partials))

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Compute running build totals per branch, commit and window."""
        builds = extract_events(
            messages, BUILD, ["branch", "commit_sha", "success"], self._max_clock_lead
        )
        aggregations = [
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count("*").alias("builds"),
            F.count_if(~is_true("success")).alias("failures"),
            F.max("tracked_at").alias("tracked_at"),
        ]
        branch_builds = builds.where(F.isnotnull("branch"))
        return aggregate_windows(
            branch_builds,
            ["branch", "commit_sha"],
            aggregations,
            self._gap,
            lateness=self._lateness,
        ).drop("window_end")

    def step(self, batch: DataFrame, state: DataFrame) -> OutputAndState:
        """Merge partial aggregates into sessions, emitting closed sessions and keeping open ones in state."""
        time_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        # Batches contain running totals, so the maximum of each count is also its latest value.
        partials = eager_checkpoint(
            batch.unionByName(state.drop("session_start"))
            .groupBy(*_WINDOW_KEY, "commit_sha")
            .agg(
                *time_bounds,
                *(
                    F.max(name).alias(name)
                    for name in ("builds", "failures", "tracked_at")
                )
            )
        )
        late_cutoff = partials.agg(
            period_start(
                shift_timestamp(F.max("tracked_at"), -self._lateness), self._gap
            )
        ).scalar()
        session_end = F.max("last_ts").over(
            Window.partitionBy("branch", "session_start")
        )
        windows = with_session_start(
            partials.groupBy(*_WINDOW_KEY).agg(*time_bounds), ["branch"], self._gap
        ).select(
            *_WINDOW_KEY,
            "session_start",
            (shift_timestamp(session_end, self._gap) < late_cutoff).alias("finished")
        )
        sessionized = partials.join(prepare_lookup(windows), _WINDOW_KEY)
        return OutputAndState(
            _summarise_sessions(sessionized.where("finished")),
            sessionized.where(~F.col("finished")),
        )


def _summarise_sessions(partials: DataFrame) -> DataFrame:
    return partials.groupBy(
        "branch", F.col("session_start").alias("first_build_ts")
    ).agg(
        F.max("last_ts").alias("last_build_ts"),
        F.sum("builds").alias("build_count"),
        F.sum("failures").alias("failed_builds"),
        F.count_distinct("commit_sha").alias("commit_count"),
    )


@job
def stream_branch_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gap: timedelta = SESSION_GAP,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Sessionize streaming builds by branch and return build, failure and distinct commit counts per session."""
    sessionizer = BranchSessions(
        spark,
        folder or new_folder_path(spark, "branch_sessions"),
        gap,
        max_clock_lead=max_clock_lead,
    )
    await_queries(
        sessionizer.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW)
    )
    return sessionizer.sessions()
