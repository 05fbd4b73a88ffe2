"""The exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fare_ledger.sources.store import Change, Store


def merge_into_store(
    stream_df: DataFrame,
    folder: str,
    merge_fn: Callable[[DataFrame, Store, Change], None],
) -> DataStreamWriter:
    """Apply each micro-batch to the store with ``merge_fn``, in one commit with its batch id."""
    store = Store(stream_df.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get("batch_id", -1):
            # A replayed batch is already committed, but must still run to advance streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id=batch_id) as change:
            merge_fn(batch_df, store, change)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/_checkpoint")
    )


def run_available_batches(writer: DataStreamWriter) -> None:
    """Process all available data in as many micro-batches as needed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
