import random
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.corpus import read_table
from creditloom.llm.quality import (
    BASE_COUNTS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_text,
    split_words,
)
from tests.support import index_by_key

CLEAN_DOCS = [
    (seed, generate_text(seed, 60 + 5 * seed, lang), lang)
    for seed, lang in enumerate(["aa", "zz"] * 30)
]
# Deliberately corrupted synthetic text.
LOW_QUALITY_TEXTS = [
    generate_text(100, 300).upper().replace(" ", "!! "),
    generate_text(101, 300).replace(" ", "### "),
    " | ".join(word for word in generate_text(102, 400).split() if len(word) > 3),
    " ".join(str(number**3) for number in range(300)),
    " ".join(word for word in generate_text(103, 900).split() if len(word) > 4),
]


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "A",
        "1",
        "10",
        "<|>",
        "é",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 20_000,
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    quality_df = evaluate_quality(documents(spark, texts)).select(
        "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert sorted(quality_df.collect()) == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_jensen_shannon_distances_match_manual_calculation(spark):
    rules = QualityRules(min_words=4, common_words=1, min_documents=1)
    results = index_by_key(
        evaluate_quality(documents(spark, ["a b a c"] * 3 + ["a X1 #.+"]), rules),
        "doc_id",
    )

    def compute_js_distance(*histograms) -> float:
        distributions = [np.array(counts) / sum(counts) for counts in histograms]
        entropies = [
            -sum(p * np.log2(p) for p in probs if p)
            for probs in (sum(distributions) / 2, *distributions)
        ]
        return np.sqrt(entropies[0] - (entropies[1] + entropies[2]) / 2)

    assert (
        results[0]["char_distance"],
        results[0]["word_distance"],
        results[0]["kept"],
    ) == (0, 0, True)
    assert results[3]["char_distance"] == pytest.approx(
        compute_js_distance([1, 1, 1, 1, 1, 1, 2], [4, 0, 0, 0, 0, 0, 3]), abs=1e-6
    )
    assert results[3]["word_distance"] == pytest.approx(
        compute_js_distance([1, 2], [2, 2]), abs=1e-6
    )


def test_drops_low_quality_documents_even_when_heavily_duplicated(spark):
    low_quality_rows = [
        (100 + i, text, "aa")
        for i, text in enumerate(LOW_QUALITY_TEXTS + [LOW_QUALITY_TEXTS[1]] * 14)
    ]
    mislabelled_rows = [
        (70, generate_text(70, 200, "zz"), "aa"),
        (71, generate_text(71), None),
        (None, generate_text(72), "aa"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            CLEAN_DOCS[0],
            *low_quality_rows,
            *mislabelled_rows,
            (None, LOW_QUALITY_TEXTS[0], "aa"),
            (1, LOW_QUALITY_TEXTS[0], "aa"),
        ],
    )
    filtered_df = filter_by_quality(docs_df, QualityRules(common_words=6))
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        [*CLEAN_DOCS, CLEAN_DOCS[0], *mislabelled_rows]
    )


def test_falls_back_to_base_rules_without_reference_distributions(spark):
    results = (
        evaluate_quality(
            documents(
                spark, [generate_text(1), LOW_QUALITY_TEXTS[0], "short"], lang=None
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.char_distance) for row in results] == [
        (True, None),
        (True, None),
        (False, None),
    ]
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_query_agrees_with_quality_labels(spark, small_data):
    labels_df = read_table(spark, small_data, "labels")
    results = (
        queries.document_quality(spark, small_data).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept for row in results if row.base_failed)
    pass_rates = [
        np.mean(
            [
                row.kept
                for row in results
                if row.quality == label and not row.base_failed
            ]
        )
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.15 and pass_rates[1] > 0.99
