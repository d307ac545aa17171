"""Running a batch function on every micro-batch of a stream.

The per-batch stream jobs report counts that start from zero in every
micro-batch. A streaming ``groupBy().count()`` would keep running totals
instead, so those jobs apply a plain batch function inside
``foreachBatch``, and the function's output gains the batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def per_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
              interval: str | None = None, available_now: bool = False, name: str | None = None,
              output_mode: str = "append") -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` on each micro-batch.

    ``interval`` sets a processing-time trigger ("2 seconds"); with
    ``available_now`` the query processes what is there and stops. The
    checkpoint records progress, so a restarted query resumes after the last
    completed batch; a batch that failed midway is run again with the same
    id, which the table sinks use to replace their partial output.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now, in as many batches as the source cuts, then stop."""
    query = per_batch(stream, handler, checkpoint, available_now=True, output_mode=output_mode)
    query.awaitTermination()


def with_batch(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a handler so the batch frame is cached while the handler runs.

    Handlers often write two outputs from one batch; caching avoids reading
    the batch's input twice. A lost executor only costs a recomputation.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run
