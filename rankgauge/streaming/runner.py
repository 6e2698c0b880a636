"""Run checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rankgauge.workspace import scratch_scope


def build_checkpointed_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to ``checkpoint_path``.

    It triggers a micro-batch every ``interval``, such as ``"1 minute"``. Without an interval, it
    processes all available data and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    Spark replays an unfinished batch after a restart, so ``process_batch`` must pass the batch ID
    to every table write to stay idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = build_checkpointed_writer(stream, f"{folder}/checkpoint", interval)
    return writer.foreachBatch(process_batch_with_cleanup).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
