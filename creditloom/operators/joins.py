"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import one_of

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 200.
HOT_KEY_FRACTION = 0.005
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ROW = 32


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` that is unique on `key`, salting hot keys to avoid skew.

    One pass over the join key finds the hot keys, which may include null. Their rows are salted across
    tasks and the matching rows of `table` are replicated for each salt. All other keys join as usual.
    """
    hash_expr = f"xxhash64({key})"
    hot_keys = (
        rows.selectExpr(f"{hash_expr} AS key")
        .stat.freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = one_of(hash_expr, hot_keys)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def fits_broadcast(keys: DataFrame) -> bool:
    """Check whether a DataFrame with a single string column is small enough to broadcast."""
    size_bytes = keys.selectExpr(
        f"sum({BYTES_PER_ROW}L + coalesce(octet_length({keys.columns[0]}), 0))"
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Return the rows whose key is in the single-column DataFrame `keys`, using a null-safe semi join."""
    key = keys.columns[0]
    lookup_df = keys.toDF("_wanted")
    return rows.join(
        F.broadcast(lookup_df) if broadcast else lookup_df,
        F.expr(f"{key} <=> _wanted"),
        "left_semi",
    )
