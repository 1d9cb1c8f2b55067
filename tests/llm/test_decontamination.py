import math
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import bm25, decontamination, queries
from creditloom.llm.batches import lengths_to_offsets
from creditloom.llm.corpus import read_table
from creditloom.llm.decontamination import drop_leaks, find_leaks, split_last_sentence
from creditloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark item.
QUESTION = "A ferry on the Großer See carries 14 carts an hour. How many carts cross between dawn and noon?"
ANSWER = "Six hours pass, so eighty-four carts cross."


def items(spark, rows=((1, QUESTION, ANSWER),)):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, question string, answer string")
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_bm25_search_matches_brute_force(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "BLOCK", 4)
    rng = np.random.default_rng(1)
    term_freqs = [
        Counter((rng.zipf(1.4, rng.integers(0, 14)) % 60).tolist()) for _ in range(300)
    ]
    terms = np.array([term for tf in term_freqs for term in tf.elements()], np.uint64)
    index = bm25.Bm25Index.build(
        terms, lengths_to_offsets([tf.total() for tf in term_freqs])
    )
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score(tf: Counter, query) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() * len(term_freqs) / len(terms))
        idf = {
            term: math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query
        }
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm) for term in query
        )

    for _ in range(30):
        query = rng.choice(70, rng.integers(1, 25), replace=False).tolist()
        score_ratios = {
            item: score(tf, query) / score(tf, tf)
            for item, tf in enumerate(term_freqs)
            if tf
        }
        actual = dict(
            index.search(index.find(np.array(query, np.uint64))[1], threshold)
        )
        assert actual == pytest.approx(
            {item: ratio for item, ratio in score_ratios.items() if ratio >= threshold}
        )


def test_detects_leak_at_any_offset(spark):
    starts = [*range(70), 20_000]
    texts = [
        f"{generate_text(start, start)} {QUESTION} {ANSWER} {generate_text(1, start % 3 * 40)}"
        for start in starts
    ]
    leaks = (
        find_leaks(documents(spark, texts), items(spark)).orderBy("doc_id").collect()
    )
    assert [row[2:] for row in leaks] == [
        (start, start + 26, 1, 1, 1, 1) for start in starts
    ]


def test_detects_perturbed_and_partial_leaks_without_false_positives(spark):
    contaminated_texts = [
        f"{QUESTION}\n{ANSWER}".upper().replace(" ", "!! "),
        f"{QUESTION} {ANSWER}".replace("14", "15").replace("noon", "dusk"),
        f"{generate_text(1)} {QUESTION} {generate_text(2)}",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        ANSWER,
        QUESTION[:45],
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
    ]
    docs_df = documents(spark, contaminated_texts + clean_texts)
    leaks_df = (
        find_leaks(docs_df, items(spark))
        .orderBy("doc_id")
        .select("doc_id", "question_overlap", "answer_overlap")
    )
    assert leaks_df.collect() == [(0, 1, 1), (1, 17 / 19, 1), (2, 1, 0)]
    assert (
        drop_leaks(docs_df, items(spark)).collect()
        == docs_df.filter("doc_id > 2").collect()
    )


def test_handles_edge_case_items_and_duplicate_rows(spark):
    edge_case_items = [
        (1, None, None),
        (2, "?!", ""),
        (3, "Yes", None),
        (None, None, ANSWER),
        (None, None, ANSWER),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (1, "yes", None),
            (2, "yes it is so", None),
            *[(None, f"So: {ANSWER}", None)] * 2,
        ],
    )
    leaks_df = find_leaks(docs_df, items(spark, edge_case_items)).select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert Counter(leaks_df.collect()) == {(1, 3, 1, None): 1, (None, None, None, 1): 2}


def test_handles_empty_inputs_and_rejects_oversized_benchmark(spark, monkeypatch):
    assert find_leaks(documents(spark, []), items(spark)).isEmpty()
    assert drop_leaks(documents(spark, [QUESTION, None]), items(spark, [])).count() == 2
    monkeypatch.setattr(decontamination, "MAX_ITEM_BYTES", 100)
    with pytest.raises(ValueError, match="bytes of test items"):
        find_leaks(documents(spark, []), items(spark))


def test_extracts_last_sentence_as_answer(spark):
    texts_df = create_small_df(
        spark,
        enumerate(["One. Why?\nSo it is.", "Only one.", None]),
        "item_id bigint, text string",
    )
    expected = [(0, "One. Why?\n", "So it is."), (1, "Only one.", ""), (2, None, None)]
    assert split_last_sentence(texts_df).collect() == expected


def test_query_finds_documents_containing_benchmark_items(spark, dirty_data):
    docs, benchmark_items = (
        read_table(spark, dirty_data, name).fillna("").collect()
        for name in ("documents", "benchmark")
    )
    casefolded_texts = {doc.doc_id: doc.text.casefold() for doc in docs}
    exact_matches = {
        (doc_id, item.item_id)
        for item in benchmark_items
        for doc_id in casefolded_texts
        if item.text.casefold() in casefolded_texts[doc_id]
    }
    leaks = {row[:2] for row in queries.benchmark_leaks(spark, dirty_data).collect()}
    assert (
        exact_matches
        and exact_matches <= leaks
        and len(leaks) <= 1.1 * len(exact_matches)
    )
