"""Commit each micro-batch of a stream to the warehouse exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from premium_ledger.session import default_settings, pin
from premium_ledger.sources.batch import Batch, Job
from premium_ledger.sources.tables import Tables
from premium_ledger.sources.warehouse import Warehouse

# Streams never drop late rows, so their state is unbounded. Keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Plan = Callable[[DataFrame, Tables], Batch]


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    plan_writes: Plan,
    interval: str | None = None,
    output_mode: str = "append",
    post_commit_job: Job | None = None,
) -> StreamingQuery:
    """Start a query that commits ``plan_writes(batch_df, tables)`` for each micro-batch.

    The query triggers every ``interval`` if given; otherwise it processes all available input and stops.
    ``post_commit_job`` runs on the updated tables after each micro-batch and is committed separately.
    On restart, Spark replays the last micro-batch with the same run IDs, which the warehouse does not
    commit twice. The checkpoint is stored in the warehouse's state directory to keep the two in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint stateful output so it is evaluated only once. Append-mode files can safely be reread.
        batch_df = batch_df if output_mode == "append" else pin(batch_df)
        # The micro-batch belongs to the stream's own session, where AQE may be disabled. Unioning it onto
        # an empty DataFrame from the warehouse session plans it there instead, so skewed keys are split.
        empty_df = warehouse.spark.createDataFrame([], batch_df.schema).limit(0)
        warehouse.run(
            partial(plan_writes, empty_df.union(batch_df)), f"{name}-{batch_id}"
        )
        if post_commit_job is not None:
            warehouse.run(post_commit_job, f"{name}-{batch_id}-then")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(stream_df.sparkSession, STATE_SETTINGS):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.state_dir}/streams/{name}")
            .trigger(**trigger)
            .start()
        )
