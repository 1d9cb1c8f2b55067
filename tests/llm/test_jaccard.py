import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from creditloom.llm import queries
from creditloom.llm.components import connected_components
from creditloom.llm.jaccard import JaccardJoin
from creditloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_matches_reference_sql

SMALL_BLOCK_OPTIONS = {"block_bytes": 8000, "slice_shingles": 1500}


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    shingle_sets: list[set], percent: int = 75
) -> list[tuple[int, int, float]]:
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b
    )
    return [
        (i, j, intersection / union)
        for i, j, intersection, union in pairs
        if 100 * intersection >= percent * union
    ]


def label_connected_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for i, j, *_ in edges:
        if labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate edited, truncated and extended variants, variants of those, and texts sharing only a long prefix."""
    rng, texts = random.Random(seed), []
    for cluster_id, num_variants in enumerate([150, 40, *[4] * 15]):
        variants = [generate_text(cluster_id, rng.randint(20, 90)).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants[: rng.choice([1, 99])]))
            for _ in range(rng.randrange(4)):
                start = rng.randrange(len(words))
                words[start : start + rng.choice([0, 1, 1, 6])] = [
                    f"new{rng.randrange(30)}"
                ]
            variants.append(words[: len(words) - rng.choice([0, 0, len(words) // 5])])
        texts += [" ".join(words) for words in variants[seed % 2 :]]
    texts += [
        f"{generate_text(99, 70)} {generate_text(100 + i, 5 + i)}" for i in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "width", "percent", "parts"),
    [(0, 5, 75, {}), (1, 5, 75, SMALL_BLOCK_OPTIONS), (3, 2, 90, SMALL_BLOCK_OPTIONS)],
)
def test_components_match_brute_force(spark, seed, width, percent, parts):
    texts = generate_near_duplicates(seed)
    shingle_sets = [shingles(text, width) for text in texts]
    actual = (
        JaccardJoin(documents(spark, texts), width, percent, **parts)
        .components()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in actual] == list(map(len, shingle_sets))
    assert [row.component_id for row in actual] == label_connected_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, percent)
    )


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark):
    texts = generate_near_duplicates(2)
    join = JaccardJoin(documents(spark, texts), **SMALL_BLOCK_OPTIONS)
    assert sorted(join.copies().collect()) == [
        (doc_id, texts.index(text)) for doc_id, text in enumerate(texts)
    ]
    shingle_sets = [
        shingles(text) if texts.index(text) == doc_id else set()
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(join.links().collect()) == brute_force_similar_pairs(shingle_sets)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    short_texts = ["a b c", "A\tb  C\n", "a b", "b a c", "é", "É"]
    at_threshold = ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    below_threshold = ["k l m n o p", "k l m n o p q"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][9000:],
        *short_texts,
        *at_threshold,
        *below_threshold,
        "z " * 9,
        "z " * 90,
    ]
    shingle_sets = list(map(shingles, texts))
    actual = (
        JaccardJoin(documents(spark, texts), block_bytes=20_000)
        .components()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in actual] == list(map(len, shingle_sets))
    assert [row.component_id for row in actual] == label_connected_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    expected_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (7, None),
        (8, None),
        (9, " "),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, text_a),
        (None, text_a + " more"),
        (3, text_b.upper()),
        (None, text_c),
        (7, None),
    ]
    docs_df = make_documents_df(
        spark, ((*row, "aa") for row in duplicate_rows + expected_rows)
    )
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.dtypes == docs_df.dtypes and Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter(expected_rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(documents(spark, []), percent=0)


@pytest.mark.usefixtures("many_partitions")
def test_merges_components_across_partitions(spark):
    nodes = random.Random(5).sample(range(900), 900)
    edges = [
        *zip(nodes[:300], nodes[1:301], strict=True),
        *((nodes[400], leaf) for leaf in nodes[400:850]),
    ]
    edges_df = create_small_df(
        spark, edges * 2, "node bigint, other bigint"
    ).repartition(5, "other")
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(900, edges))
        if node != root
    ]
    assert (
        sorted(connected_components(edges_df, edges_per_task=50).collect()) == expected
    )


def test_query_matches_reference_sql(spark, dirty_data):
    connection = duckdb.connect()
    connection.register(
        "documents", spark.read.parquet(f"{dirty_data}/documents.parquet").toArrow()
    )
    components_df = queries.near_duplicate_components(spark, dirty_data)
    assert_matches_reference_sql(components_df, connection, "near_duplicate_components")
