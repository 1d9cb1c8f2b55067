"""Run streaming queries with exactly-once writes to tables.

On restart, Spark replays the in-flight micro-batch from its checkpoint. Each table records its last
committed batch and skips a replay of it, which makes writes idempotent.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.table import BatchId, Table

STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
# State grows with the number of customers or events, so keep it on disk and checkpoint only the changelog.
ROCKSDB_STATE_CONF = {
    f"{STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics costs an extra lookup before every write.
    f"{STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_stream_start_lock = threading.Lock()


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, BatchId], object],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call `write_batch` on each micro-batch, storing offsets and state in `checkpoint_dir`.

    Returns after processing the available data. With a trigger interval such as `every='1 minute'`, keeps running.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        write_batch(
            batch_df,
            BatchId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId")
                or checkpoint_dir,
                batch_number,
            ),
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with _stream_start_lock, _override_state_conf(spark):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_into(
    table: Table, stream_df: DataFrame, output_mode: str, every: str | None = None
) -> Table:
    """Write a stream to `table`: 'append' mode adds rows, 'update' upserts and 'complete' overwrites."""
    write_to_table = {
        "append": table.append,
        "update": table.upsert,
        "complete": table.replace,
    }[output_mode]

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.holds(batch_id):
            # The batch is already committed to the table, but Spark only saves state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_to_table(batch_df, batch_id)

    run_stream(stream_df, f"{table.path}/_stream", write_batch, output_mode, every)
    return table


@contextmanager
def _override_state_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store config. A query copies the session config at startup, so it keeps these values."""
    overrides = {
        name: value
        for name, value in ROCKSDB_STATE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    if spark.sparkContext.master.startswith("local"):
        # Each partition commits a state store per batch, and local mode gains nothing from more partitions than cores.
        overrides[SHUFFLE_PARTITIONS_KEY] = str(
            min(
                int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
                spark.sparkContext.defaultParallelism,
            )
        )
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
