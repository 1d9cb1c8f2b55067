"""Text table I/O and Spark SQL helpers shared by the operators."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import literal
from creditloom.session import new_scratch_path
from creditloom.sources.inputs import input_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics.
    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def flatten_row_struct(df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Select the fields of the `row` struct followed by `extra_cols`, which replace fields with the same name.

    Operators wrap pass-through input columns in `row` to avoid name collisions with intermediate columns.
    """
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *extra_cols
    )


def let(body: str, **bindings: str) -> str:
    """Build a SQL let expression: each binding is evaluated once and is visible to later bindings and `body`.

    Spark may inline a column into a lambda and re-evaluate it for every element, but never does so for a
    lambda's own argument. `element_at` caches its data type, whereas `[0]` recomputes it for every row, at
    a cost that doubles with each level of nesting.
    """
    for name, value in reversed(bindings.items()):
        body = f"element_at(transform(array({value}), {name} -> {body}), 1)"
    return body


def record(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def matches(text: str, pattern: str, group: int = 0) -> str:
    """Build a SQL expression that extracts all matches of `pattern`. Null input yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, {group})"
