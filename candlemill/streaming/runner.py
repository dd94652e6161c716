"""Helpers to stream landing files and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.session import intermediates
from candlemill.sources.folders import Folder
from candlemill.sources.warehouse import Transaction, Warehouse
from candlemill.tables import Table

HOURLY_TRIGGER = "1 hour"
# Each micro-batch adds a folder. A month partition is compacted once it exceeds this limit.
MOST_FOLDERS = 100


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the table's schema."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_batches(
    stream_df: DataFrame,
    target: str,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and commits its writes.

    The batch ID is committed together with the data, so replaying a batch after a crash is
    idempotent. The checkpoint is stored in the target, alongside the output tables.

    Args:
        every: Trigger interval, e.g. ``HOURLY_TRIGGER``. If None, process available data and stop.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, target)
        last_committed_id = warehouse.mark(name)
        if last_committed_id is None or batch_id > last_committed_id:
            with warehouse.release() as txn, intermediates(batch_df.sparkSession):
                process_batch(txn, batch_df)
                for table in list(txn.grown):
                    txn.compact(table, MOST_FOLDERS)
                txn.marks[name] = batch_id
        elif batch_id == last_committed_id:
            # Stateful operators only commit their state when the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {name} is behind the tables in {target}."
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            Folder(stream_df.sparkSession, target).path(f"_streams/{name}"),
        )
        .trigger(**trigger)
        .start()
    )
