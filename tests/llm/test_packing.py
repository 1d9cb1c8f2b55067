import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import packing, queries
from creditloom.llm.complements import SumIndex, best_fit, plan_packing
from creditloom.llm.corpus import read_table
from creditloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import load_reference_encoder

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 9))


def make_pieces_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")
    )


def assert_contiguous_packing(rows, capacity: int) -> int:
    """Assert that offsets and sequence IDs are contiguous and no sequence exceeds capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_assigns_every_piece_exactly_once(counts):
    plan = plan_packing(counts, 30)
    assert (
        Counter(length for pattern, repeats in plan for length in pattern * repeats)
        == counts
    )
    assert all(sum(pattern) <= 30 and repeats > 0 for pattern, repeats in plan)


@settings(max_examples=100, deadline=None, database=None)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_naive_best_fit_decreasing(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        sum(pattern)
        for pattern, repeats in best_fit(counts, 30)
        for _ in range(repeats)
    ) == sorted(bin_loads)


@settings(max_examples=50, deadline=None, database=None)
@given(HISTOGRAMS)
def test_incremental_index_update_matches_rebuild(counts):
    index = SumIndex(counts, 30)
    while counts:
        index.take(*counts.popitem())
        assert all(
            map(np.array_equal, index.ways.values(), SumIndex(counts, 30).ways.values())
        )


def test_complement_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    sequence_counts = [
        sum(repeats for _, repeats in planner(counts, 100))
        for planner in (plan_packing, best_fit)
    ]
    assert sequence_counts == [9 * 10**9, 11 * 10**9]


@pytest.mark.usefixtures("many_partitions")
def test_packing_round_trip_preserves_every_document(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * size for size in (62, 63, 64, 127)),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(
            documents(spark, texts), tokenizer, end_id=1, capacity=64
        ),
        64,
    )
    assert_contiguous_packing(packed_df.collect(), 64)
    restored = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df).collect():
        for offset, length, doc_id, piece in sequence.pieces:
            restored[doc_id][piece] = np.frombuffer(sequence.ids, "<u4")[
                offset : offset + length
            ].tolist()
    encode = load_reference_encoder(queries.TOKENIZER_FILE)
    for doc_id, text in enumerate(texts):
        token_ids = [*encode(text or ""), 1]
        assert restored[doc_id] == {
            start // 64: token_ids[start : start + 64]
            for start in range(0, len(token_ids), 64)
        }


@pytest.mark.usefixtures("many_partitions")
def test_assigns_distinct_positions_to_duplicate_rows_and_null_ids(spark):
    packed_rows = packing.pack_sequences(
        make_pieces_df(spark, [(1, 0, 3)] * 600 + [(None, None, 4)] * 300), 10
    ).collect()
    assert (
        len(packed_rows),
        assert_contiguous_packing(packed_rows, 10),
        packed_rows[0]["odd.name"],
    ) == (900, 300, {"odd.name": 1})


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_sequences(make_pieces_df(spark, [(1, 0, length)]), 10)


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_query_packing_is_near_optimal(spark, dirty_data):
    encode = load_reference_encoder(queries.TOKENIZER_FILE)
    docs = read_table(spark, dirty_data, "documents").collect()
    token_ids = {
        row.doc_id: np.array([*encode(row.text or ""), 1], "<u4") for row in docs
    }
    packed_rows = queries.packed_documents(spark, dirty_data).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in packed_rows
    )
    assert (
        sum(row.length for row in packed_rows) == total_tokens
        and assert_contiguous_packing(packed_rows, 4096) <= total_tokens / 4096 + 2
    )
