import pytest

import corpus_pipeline
from creditloom.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text

BENCHMARK_ITEM = generate_text(500, 40)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id + 1, 200, lang), lang)
    for doc_id, lang in enumerate(["aa", "zz"] * 20)
]
# Synthetic texts, keyed by the pipeline stage expected to drop them.
REJECTED_TEXTS_BY_STAGE = {
    "language_id": [*EDGE_CASE_TEXTS[:3], " ".join(map(str, range(99)))],
    "quality_rules": [
        generate_text(100, 20),
        generate_text(101, 200).replace(" ", "%%% "),
        generate_text(102, 10) * 20,
    ],
    "ngram_jaccard_join": [CLEAN_DOCS[0][1], CLEAN_DOCS[1][1] + " der ez"],
    "benchmark_decontamination": [
        f"{generate_text(103)} {BENCHMARK_ITEM} {generate_text(104)}"
    ],
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    cases = dict(
        enumerate(
            (
                (stage, text)
                for stage, texts in REJECTED_TEXTS_BY_STAGE.items()
                for text in texts
            ),
            start=100,
        )
    )
    rows = [
        *CLEAN_DOCS,
        (99, EDGE_CASE_TEXTS[-1], None),
        *((doc_id, text, "aa") for doc_id, (_, text) in cases.items()),
    ]
    input_df = docs_df = make_documents_df(spark, rows)
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        expected_ids -= {
            doc_id
            for doc_id, (rejecting_stage, _) in cases.items()
            if rejecting_stage == name
        }
        assert {row.doc_id for row in docs_df.collect()} == expected_ids, name
    assert docs_df.selectExpr("max(offset + length)").first()[0] == 4096


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
