"""Exactly-once streaming sink for the table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sinks.store import TableStore


def stream_to_store(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch inside a store transaction.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs indefinitely; otherwise it
    stops after processing all available data. The batch ID is committed with the batch's changes,
    so replaying a batch after a restart is a no-op. A store holds its stream's checkpoint and
    supports only one stream.
    """

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("last_micro_batch", -1):
            # Force evaluation: Spark saves a query's state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            process_batch(batch_df)
            store.notes["last_micro_batch"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_idempotently)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
