"""Start and supervise streaming queries."""

import threading
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rigwatch.session import (
    TIMESTAMP_PUSHDOWN_SETTINGS,
    configured,
    get_fixed_partition_count,
)

# A query's processing-time trigger interval. AVAILABLE_NOW processes all available input and then stops.
Trigger = timedelta | None
AVAILABLE_NOW: Trigger = None

Sink = Callable[[DataStreamWriter], StreamingQuery]

# For state that grows with the number of events and so must be kept off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# No query here chains stateful operators. Disabling allowMultiple makes Spark filter late data by the
# watermark of all earlier batches, without a one-batch lag, so no-data batches are not needed to advance it.
_STREAM_SETTINGS = {
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_POLL_SECONDS = 1

# A query copies the session config on startup, so queries must not start concurrently.
_start_lock = threading.Lock()


def foreach_batch_sink(process_batch: Callable[[DataFrame, int], None]) -> Sink:
    """Return a sink that passes each micro-batch and its id to a function. A batch may be replayed after a crash."""
    return lambda writer: writer.foreachBatch(process_batch).start()


def parquet_sink(path: str) -> Sink:
    """Return a sink that appends each micro-batch to a Parquet folder exactly once."""
    return lambda writer: writer.format("parquet").start(path)


def start_stream(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start writing a stream to a sink, or resume it from its checkpoint."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(trigger))
    spark = df.sparkSession
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark))
    }
    with _start_lock, configured(
        spark, {**_STREAM_SETTINGS, **shuffle_settings, **(settings or {})}
    ):
        return sink(writer)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
