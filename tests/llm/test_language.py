import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import automaton, queries
from creditloom.llm.batches import lengths_to_offsets
from creditloom.llm.corpus import read_table
from creditloom.llm.language import PASSAGE_CHARS, LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_text,
)

LABELLED_DOCS = [
    (seed, generate_text(seed, 200, lang), lang)
    for seed, lang in enumerate(["aa", "aa", "aa", "zz"] * 15)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [
        (None, None, "no text"),
        (1, "12 34", "no letters"),
        (2, generate_text(2), None),
    ]
    return LanguageModel.fit(make_documents_df(spark, LABELLED_DOCS + invalid_rows))


def count_greedy_phrases(text: str, reference: str) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("abc", max_size=40), st.lists(st.text("abcd", max_size=40), max_size=5))
def test_phrase_counts_match_naive_substring_search(reference, texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(automaton, "STRETCH", 16)
        (phrase_counts,) = automaton.count_phrases(
            data, offsets, [automaton.build_suffix_automaton(reference.encode())]
        )
    chunked_texts = [
        [text[start : start + 16] for start in range(0, len(text), 16)]
        for text in texts
    ]
    assert phrase_counts.tolist() == [
        sum(count_greedy_phrases(chunk, reference) for chunk in chunks)
        for chunks in chunked_texts
    ]


def test_prediction_uses_full_text(spark, model):
    texts = [
        generate_text(90, 8),
        generate_text(91, 8, "zz").upper(),
        generate_text(92, 2000) + generate_text(93, 9000, "zz"),
    ]
    predictions = model.identify(documents(spark, texts)).orderBy("doc_id").collect()
    assert model.languages == ["aa", "zz"]
    assert [(row.lang_pred, row.score > 0.99) for row in predictions] == [
        ("aa", True),
        ("zz", True),
        ("zz", True),
    ]


def test_handles_edge_case_texts_and_duplicate_rows(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "12, 34!"])
    predictions = model.identify(docs_df.union(docs_df)).orderBy("doc_id").collect()
    assert predictions[::2] == predictions[1::2] and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [
        (row.doc_id, row.score) for row in predictions[::2] if row.lang_pred == "und"
    ] == [(0, 0), (1, 0), (2, 0), (8, 0)]


def test_filter_returns_identified_rows_unchanged(spark, model):
    docs_df = documents(
        spark, [generate_text(95), None, "...", generate_text(96, lang="zz")]
    )
    assert (
        model.keep_identified(docs_df).collect()
        == docs_df.filter("doc_id IN (0, 3)").collect()
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert tied_model.identify(documents(spark, ["same"])).select(
        "lang_pred", "score"
    ).collect() == [("a", 0.5)]


def test_sample_is_bounded_and_invariant_to_duplicates_and_row_order(spark):
    baseline_model, model_with_duplicates = (
        LanguageModel.fit(make_documents_df(spark, rows), sample_passages=4)
        for rows in (LABELLED_DOCS, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 40)
    )
    assert max(baseline_model.lengths) <= 2 * 4 * PASSAGE_CHARS
    assert all(
        map(np.array_equal, baseline_model.automata, model_with_duplicates.automata)
    )


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert empty_model.identify(documents(spark, ["text"])).first().lang_pred == "und"
    assert empty_model.identify(documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    predictions_df = queries.document_languages(spark, small_data).join(
        read_table(spark, small_data, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
