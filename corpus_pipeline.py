"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last are filters that leave the retained rows unchanged. Empty input produces empty output. See
`creditloom.llm` for how each operator handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.corpus import read_table, materialize_to_parquet
from creditloom.llm.decontamination import drop_leaks
from creditloom.llm.jaccard import JaccardJoin
from creditloom.llm.language import LanguageModel
from creditloom.llm.quality import filter_by_quality
from creditloom.llm.queries import read_benchmark_items, build_packing_manifest


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus's labelled languages."""
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or atypical of prose in their language."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_leaks(docs, read_benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the training sequences."""
    return build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PIPELINE_STAGES on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
