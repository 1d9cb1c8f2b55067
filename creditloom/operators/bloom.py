"""A DataFrame-backed Bloom filter that prunes rows at scan time when the key set is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.session import materialize

KEYS_PER_WORD = 4
MAX_WORDS = 2**22


class BloomFilter:
    """Bloom filter over the single-column DataFrame `keys`, including null, in at most MAX_WORDS 64-bit words.

    Each key sets four bits in one word. The false positive rate is about 1 in 200 for up to 16 million
    keys and rises to 1 in 6 at 64 million.
    """

    def __init__(self, keys: DataFrame):
        hash_expr = f"xxhash64({keys.columns[0]})"
        num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        self._word = f"shiftrightunsigned({hash_expr}, 24) % {num_words}"
        self._mask = f"({' | '.join(bit_exprs)})"
        masks_df = keys.selectExpr(
            f"{self._word} AS _bloom_word", f"{self._mask} AS mask"
        )
        self._words = materialize(
            masks_df.groupBy("_bloom_word").agg(F.bit_or("mask").alias("_bloom_bits"))
        )

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives, without a shuffle."""
        might_contain = F.expr(
            f"{self._word} = _bloom_word AND (_bloom_bits & {self._mask}) = {self._mask}"
        )
        return rows.join(F.broadcast(self._words), might_contain, "left_semi")
