"""Token count cache keyed by text digest, so each text is encoded once per tokenizer version across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import columns
from creditloom.llm.tokens import Tokenizer
from creditloom.operators.bloom import BloomFilter
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize
from creditloom.sources.table import Table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


class TokenCountCache:
    """Token counts stored in `cache_dir`, keyed by tokenizer version and SHA-256 of the normalised text.

    New counts are appended atomically, so a failed run leaves the cache unchanged. Concurrent runs
    may append the same count; these entries are deduplicated on lookup.
    """

    def __init__(self, spark: SparkSession, cache_dir: str):
        self.table = Table(spark, cache_dir, empty_schema=CACHE_SCHEMA)

    def count(self, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Return doc_id, n_bytes and n_tokens for each row of `docs` (doc_id, text), including duplicates and null ids.

        Null text is treated as empty. Other columns are ignored. Cache misses are counted and stored eagerly.
        """
        texts = docs.select(
            "doc_id",
            *columns(
                n_bytes="bigint(coalesce(octet_length(text), 0))",
                content=tokenizer.normalised("text"),
            )
        ).selectExpr("*", "unhex(sha2(content, 256)) AS digest")
        digests = materialize(texts.drop("content"))
        cache_misses = materialize(
            digests.select("digest")
            .distinct()
            .join(self._counts(tokenizer), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            # Reduce shuffle size: filter out cache hits at the scan and deduplicate misses map-side.
            candidates = (
                BloomFilter(cache_misses)
                .sieve(texts.select("digest", "content"))
                .dropDuplicates(["digest"])
            )
            uncached_texts = candidates.join(cache_misses, "digest", "left_semi")
            version = F.lit(tokenizer.version).alias("tokenizer")
            self.table.append(
                uncached_texts.select(
                    version, "digest", tokenizer.count("content").alias("n_tokens")
                )
            )
        counts = self._counts(tokenizer).distinct()
        return lookup_join(digests, counts, "digest").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _counts(self, tokenizer: Tokenizer) -> DataFrame:
        return (
            self.table.read()
            .filter(F.col("tokenizer") == tokenizer.version)
            .drop("tokenizer")
        )
