"""Shingle sets and prefixes for all distinct texts, with shingles ordered by document frequency.

Counting shingles is the expensive part of a prefix join. Distinct texts are hash-partitioned into blocks
of bounded size. Each block sends its partial counts, packed by hash range, to one task per range, which
returns a one-byte frequency level per shingle. This avoids skew: even a shingle found in a third of all
texts costs only one entry per block, and no task receives all the texts that contain it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.batches import (
    from_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    to_binary,
    hash_word_ngrams,
)

TEXT_ID_EXPR = "unhex(md5(coalesce(text, '')))"
SHINGLE_SET_SCHEMA = "text_id binary, node bigint, size bigint, centrality double, prefix array<bigint>, shared array<bigint>"
LEVELS_PER_DOUBLING = 4
LOW_32_BITS_MASK = 2**32 - 1


def build_shingle_sets(
    docs: DataFrame, ngram_size: int, percent: int, n_blocks: int
) -> DataFrame:
    """Return one SHINGLE_SET_SCHEMA row per distinct `text`.

    Shingles are 64-bit hashes of `ngram_size` words after ASCII lowercasing. `node` is the text's numeric id and
    `size` is its shingle count. Two sets with a similarity of at least `percent` must share one of their rarest
    few shingles. `prefix` lists those, rarest first, excluding shingles unique to the text; `shared` does the
    same for the whole set. Both are empty for most texts, which proves that they have no match. `centrality`
    increases with the document frequency of the prefix shingles.
    """
    with_block = docs.selectExpr("coalesce(text, '') AS text").selectExpr(
        "*", f"pmod(xxhash64(text), {n_blocks}) AS block"
    )
    texts_by_block = with_block.groupBy("block").agg(
        F.collect_set("text").alias("texts")
    )
    texts = texts_by_block.selectExpr("block", "explode(texts) AS text")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _counts(block, ngram_size, n_blocks)

    def build_block_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            block.sort_by("text_id"), frequencies.sort_by("span"), ngram_size, percent
        )

    partial_counts = texts.groupBy("block").applyInArrow(
        count_shingles, "span bigint, asker bigint, tails binary, counts binary"
    )
    frequencies = partial_counts.groupBy("span").applyInArrow(
        _compute_frequency_levels, "span bigint, asker bigint, levels binary"
    )
    with_text_id = texts.selectExpr("*", f"{TEXT_ID_EXPR} AS text_id")
    return (
        with_text_id.groupBy("block")
        .cogroup(frequencies.groupBy("asker"))
        .applyInArrow(build_block_sets, SHINGLE_SET_SCHEMA)
    )


def min_required_overlap(size, percent: int):
    """Return the minimum number of shingles a set of `size` must share with another to reach `percent` similarity."""
    return -(-size * percent // 100)


def _members(
    block: pa.Table, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles in ascending order and its (text index, shingle index) membership pairs."""
    hashes, offsets = hash_word_ngrams(
        pc.ascii_lower(block["text"].combine_chunks()), ngram_size
    )
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs = np.sort(offsets_to_parent_indices(offsets) << 32 | shingle_idx)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return shingles, pairs >> 32, pairs & LOW_32_BITS_MASK


def _counts(block: pa.Table, ngram_size: int, n_spans: int) -> pa.Table:
    """Count a block's shingles by span (a range of the hash's high bits), keyed within each span by the low 32 bits.

    A collision overestimates the frequency of both shingles. This is safe: it changes their order
    consistently across blocks, and a prefix filter is exact under any global ordering.
    """
    shingles, _, shingle_idx = _members(block, ngram_size)
    span = ((shingles >> 32) * n_spans >> 32).astype(np.int64)
    span_offsets = find_run_offsets(span)
    return pa.table(
        {
            "span": span[span_offsets[:-1]],
            "asker": pa.repeat(block["block"][0], len(span_offsets) - 1),
            "tails": to_binary(shingles.astype(np.uint32), span_offsets),
            "counts": to_binary(
                np.bincount(shingle_idx).astype(np.uint32), span_offsets
            ),
        }
    )


def _compute_frequency_levels(span: pa.Table) -> pa.Table:
    """Return the log-scaled document frequency of each shingle in `span`. Level 0 means it occurs in only one text."""
    low_bits, offsets = from_binary(span["tails"], np.uint32)
    shingle_idx = np.unique(low_bits, return_inverse=True)[1]
    totals = np.bincount(shingle_idx, from_binary(span["counts"], np.uint32)[0])
    levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)
    return span.select(["span", "asker"]).append_column(
        "levels", to_binary(levels[shingle_idx], offsets)
    )


def _build_ordered_sets(
    block: pa.Table, frequencies: pa.Table, ngram_size: int, percent: int
) -> pa.Table:
    shingles, text_idx, shingle_idx = _members(block, ngram_size)
    levels = from_binary(frequencies["levels"], np.uint8)[0].astype(np.int64)
    sorted_keys = np.sort(text_idx << 40 | levels[shingle_idx] << 32 | shingle_idx)
    sorted_levels = sorted_keys >> 32 & 255

    sizes = np.bincount(text_idx, minlength=len(block))
    prefix_sizes = sizes - min_required_overlap(sizes, percent) + 1
    in_prefix = (
        np.arange(len(text_idx))
        < (lengths_to_offsets(sizes)[:-1] + prefix_sizes)[text_idx]
    )
    centrality = (
        np.bincount(text_idx[in_prefix], sorted_levels[in_prefix], len(block))
        / prefix_sizes
    )
    is_shared = (sorted_levels > 0) & (centrality > 0)[text_idx]

    def build_shingle_lists(mask: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(np.bincount(text_idx[mask], minlength=len(block)))
        return pa.ListArray.from_arrays(
            offsets, shingles[sorted_keys[mask] & LOW_32_BITS_MASK].view(np.int64)
        )

    return pa.table(
        {
            "text_id": block["text_id"],
            "node": (block["block"][0].as_py() << 32) + np.arange(len(block)),
            "size": sizes,
            "centrality": centrality,
            "prefix": build_shingle_lists(is_shared & in_prefix),
            "shared": build_shingle_lists(is_shared),
        }
    )
