"""Helpers for processing Arrow batches of text within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 4 * 2**20
# Fibonacci hashing constant: 2 ** 64 divided by the golden ratio, an odd number with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Kernel = Callable[[pa.Array], pa.Array]


def make_text_udf(
    make_kernel: Callable[[], Kernel], return_type: str | DataType
) -> Callable[[str], Column]:
    """Create an Arrow UDF that applies a kernel to slices of about SLICE_BYTES, without splitting any text.

    The kernel is created once per task. Null texts are passed to it as empty strings.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            texts = batch.fill_null("")
            slice_ids = (
                np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
                // SLICE_BYTES
            )
            for start, end in pairwise(find_run_offsets(slice_ids)):
                yield kernel(texts[start:end])

    # Mark as nondeterministic so Spark does not inline the call into every filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's offsets into them."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().dictionary_encode(), lengths_to_offsets(
        words.value_lengths().fill_null(0).to_numpy()
    )


def hash_word_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word n-gram, and each text's offsets into the hashes.

    A text with fewer than `ngram_size` words gets a single hash of all its words. A text with no words gets none.
    """
    words, offsets = split_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(offsets)
    starts = offsets + np.arange(len(offsets)) * ngram_size
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]

    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(ngram_size):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    return hashes[concat_ranges(starts[:-1], ngram_counts)], lengths_to_offsets(
        ngram_counts
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into binary values, which Spark transfers without per-element overhead."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat numeric array and each row's offsets into it."""
    values = np.frombuffer(b"".join(column.cast(pa.large_binary()).to_pylist()), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )
