"""Queries that run each text operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import columns
from creditloom.llm import chat, packing
from creditloom.llm.corpus import read_table
from creditloom.llm.decontamination import find_leaks, split_last_sentence
from creditloom.llm.jaccard import JaccardJoin
from creditloom.llm.language import LanguageModel
from creditloom.llm.licenses import LicenseScan
from creditloom.llm.quality import evaluate_quality
from creditloom.llm.sharding import assign_shards
from creditloom.llm.token_cache import TokenCountCache
from creditloom.llm.tokens import Tokenizer, tokenizer_path
from creditloom.llm.urls import UrlRule, classify_pages
from creditloom.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
ROW_BYTES = 8
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training record with a loss mask."""
    return chat.format_chats(
        chat.with_text_parts(read_table(spark, data_dir, "conversations"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, starting from an empty cache, and flag documents over TOKEN_LIMIT."""
    cache = TokenCountCache(spark, new_scratch_path(spark, "token-counts"))
    counts = cache.count(
        _read_documents(spark, data_dir), Tokenizer(tokenizer_path(TOKENIZER_FILE))
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its reference language, and quality filter result."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents; the rest are flagged `held_out`."""
    docs = _read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(f"NOT {IS_HELD_OUT}"))
    return model.identify(
        docs.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "text")
    ).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return LicenseScan(_read_documents(spark, data_dir)).labels()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by URL_RULES and by its host's reputation."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(_read_documents(spark, data_dir)).components()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document leaks the item."""
    return find_leaks(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to NUM_SHARDS shards of nearly equal byte size, partitioned by language, source and length.

    Identical texts are co-located. Shards are balanced by bytes rather than by key, so `grown_shard` is null.
    """
    doc_metadata = (
        _read_documents(spark, data_dir)
        .fillna({"text": ""})
        .select(
            "doc_id",
            "lang",
            "source",
            *columns(
                size=f"octet_length(text) + {ROW_BYTES}L",
                text_crc32="crc32(text)",
                text_hash="xxhash64(text)",
            ),
        )
    )
    return assign_shards(
        doc_metadata, "size", ["lang", "source", "log(size)"], "text_hash", NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences and list the chunks, replacing their token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, Tokenizer(tokenizer_path(TOKENIZER_FILE)), EOS_TOKEN_ID
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_last_sentence(read_table(spark, data_dir, "benchmark"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
