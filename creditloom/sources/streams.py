"""Streaming sources for reading growing input tables and replaying static ones."""

import math

from pyspark.sql import DataFrame, SparkSession

from creditloom.session import new_scratch_path
from creditloom.sources.files import is_directory
from creditloom.sources.inputs import input_path, read_input
from creditloom.sources.schemas import INPUT_TYPES, SCHEMAS

# Upper limits for one micro-batch, regardless of backlog size.
MAX_BATCH_BYTES = 256 * 2**30
MAX_BATCH_FILES = 2000
REPLAY_BATCHES = 3


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    path = input_path(data_dir, name)
    if not is_directory(spark, path):
        # The file source rejects a single-file or nonexistent path, but accepts a glob pattern that matches it.
        path = input_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**rate_limit)
        .parquet(path)
        .selectExpr(*INPUT_TYPES[name])
    )


def replay_input(
    spark: SparkSession, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static table in micro-batches, rewriting it to a scratch path only if it has too few files."""
    df = read_input(spark, data_dir, name)
    if len(df.inputFiles()) < batches:
        data_dir = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            input_path(data_dir, name)
        )
        df = read_input(spark, data_dir, name)
    return stream_input(
        spark,
        data_dir,
        name,
        min(math.ceil(len(df.inputFiles()) / batches), MAX_BATCH_FILES),
    )
