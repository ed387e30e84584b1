"""Custom stateful stream processing, with state stored in a table.

Spark's per-key stateful operators process all rows for a key in one task, and a single device or
branch may account for a third of the data. Here both the micro-batch and the state are DataFrames,
so a step can use any operator that distributes a hot key across the cluster.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rigwatch.defaults import LIVE_TRIGGER
from rigwatch.sources.versions import BatchLog, Snapshot
from rigwatch.streaming.runtime import Trigger, foreach_batch_sink, start_stream


class OutputAndState(NamedTuple):
    """A stream's output rows and its state for the next micro-batch."""

    output: DataFrame
    state: DataFrame


class StatefulStream(ABC):
    """Base class for streams that maintain a state table and an output log under ``path``.

    Each micro-batch starts from the state committed by the previous one, so replaying it after a
    crash gives the same result as the first attempt.
    """

    state_schema: str
    output_schema: str
    output_keys: Sequence[str] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._state = Snapshot(spark, f"{path}/state", self.state_schema)
        self._output = BatchLog(
            spark, f"{path}/output", self.output_schema, self.output_keys
        )

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the input for ``step``."""

    @abstractmethod
    def step(self, batch: DataFrame, state: DataFrame) -> OutputAndState:
        """Process one micro-batch and return its output and the updated state."""

    def start(
        self, messages: DataFrame, every: Trigger = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint and saved state."""
        df = self.prepare(messages)
        return start_stream(
            df,
            foreach_batch_sink(self._advance),
            self._checkpoint,
            every,
            self.output_mode,
        )

    def tables(self) -> OutputAndState:
        """Return the full output and the state, both as of the last completed micro-batch."""
        next_batch_id = self._state.next_version()
        return OutputAndState(
            self._output.read(before=next_batch_id),
            self._state.read(before=next_batch_id),
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        output, state = self.step(batch, self._state.read(before=batch_id))
        self._output.write(output, batch_id)
        self._state.replace(state, batch_id)
