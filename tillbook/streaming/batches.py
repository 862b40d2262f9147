"""Apply a function to each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.cluster.scratch import scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its ID.

    Spark replays an unfinished batch after a restart, so ``handler`` must be idempotent.
    Any data it stages is cleaned up after each batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_location).start()
