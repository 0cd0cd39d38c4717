"""Write a stream to a table store with exactly-once semantics.

The manifest that commits a micro-batch's changes also records its batch id. On restart Spark
replays at most the last micro-batch, and that id determines whether it is applied or skipped.

The feeds have unbounded lateness, so a watermark would drop rows. State that grows with every
event is therefore kept in the store's tables rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from nightledger.sources.files import Folder
from nightledger.sources.scratch import Scratch, scratch_space
from nightledger.sources.store import Change, TableStore

_PROGRESS = "_stream"


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Scratch], Mapping[str, Change]],
    every: str | None = None,
) -> None:
    """Publish the changes that ``process_batch`` returns for each micro-batch of ``stream_df``.

    Returns once all input available at the start is processed. With a trigger interval such as
    ``every="1 minute"`` it runs until the query is stopped. Each store supports only one stream.
    """
    if store.last_batch_id >= 0 and not Folder(store.spark, store.path).has(_PROGRESS):
        # Without the checkpoint, batch ids would restart at 0 and new batches would be skipped.
        raise RuntimeError(
            f"{store.path} follows a stream, but its {_PROGRESS} folder is missing"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with scratch_space(store.spark) as scratch:
            # A replayed batch is still executed, since stateful operators must update their state.
            staged_df = scratch.stage(batch_df)
            if batch_id is None or batch_id > store.last_batch_id:
                store.publish(process_batch(staged_df, scratch), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.path}/{_PROGRESS}")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.last_batch_id < 0:
        # No input has arrived yet. Publish an empty batch so the tables exist for readers.
        publish_batch(store.spark.createDataFrame([], stream_df.schema), None)
