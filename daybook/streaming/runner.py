"""Run a batch job on a stream using `foreachBatch` with checkpointing."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchJob = Callable[[DataFrame], None]


def follow(
    stream_df: DataFrame,
    job: BatchJob,
    checkpoint_path: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies `job` to each micro-batch.

    Without a `trigger_interval`, the query processes the currently available data and stops.
    """
    writer = stream_df.writeStream.foreachBatch(lambda batch_df, _: job(batch_df))
    if trigger_interval:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint_path).start()


def catch_up(stream_df: DataFrame, job: BatchJob, checkpoint_path: str) -> None:
    """Apply `job` to all data received since the checkpoint, blocking until it finishes."""
    follow(stream_df, job, checkpoint_path).awaitTermination()
