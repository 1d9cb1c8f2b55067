"""Best-fit packing of documents into as few training sequences as possible, splitting only oversized documents.

The corpus is packed globally: a plan is computed from the histogram of chunk lengths, chunks get a global
row index ordered by length, and each index is mapped to a slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, random_ticket
from creditloom.llm.complements import plan_packing
from creditloom.llm.corpus import flatten_row_struct
from creditloom.llm.tokens import Tokenizer
from creditloom.operators.ordering import with_row_index
from creditloom.session import collect_bounded, materialize, create_small_df

MAX_SEQUENCE_LENGTH = 4096
TOKEN_ID_BYTES = 4
RUN_SCHEMA = "length bigint, first bigint, beyond bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text), append `end_id` and split into chunks of at most `capacity` tokens.

    Returns doc_id, piece (zero-based chunk index), start, length and ids (little-endian uint32). Null or empty text
    yields one chunk containing only `end_id`. Duplicate rows yield duplicate chunks. Other columns are ignored.
    """
    token_ids = F.concat(
        tokenizer.ids("text"), F.lit(end_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    chunk_starts = f"posexplode(sequence(0L, length(ids) DIV {TOKEN_ID_BYTES} - 1, {capacity})) AS (piece, start)"
    return (
        docs.select("doc_id", token_ids.alias("ids"))
        .selectExpr("*", chunk_starts)
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, int(start) * {TOKEN_ID_BYTES} + 1, {capacity * TOKEN_ID_BYTES})"
            ),
        )
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"length(ids) DIV {TOKEN_ID_BYTES} AS length",
            "ids",
        )
    )


def pack_sequences(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `chunks` (doc_id, piece, length and any other columns).

    Sequences are numbered from 0 and filled without gaps. Every row gets its own slot, including duplicate rows
    and null ids, and chunks of equal length are assigned in a seeded random order. Existing `sequence_id` and
    `offset` columns are replaced. A length that is null or outside 1 to `capacity` raises an error.
    """
    random_key = random_ticket("doc_id, piece", "packing")
    keyed_chunks = materialize(
        chunks.selectExpr(
            "struct(*) AS row",
            "length",
            f"{random_key} AS ticket",
            "monotonically_increasing_id() AS id",
        )
    )
    counts = dict(
        collect_bounded(
            keyed_chunks.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    runs = create_small_df(
        chunks.sparkSession, _plan_runs(counts, capacity), RUN_SCHEMA
    )
    with_runs = with_row_index(keyed_chunks, ["length", "ticket", "id"], "number").join(
        F.broadcast(runs), "length"
    )
    slot_cols = columns(
        sequence_id="first_sequence + (number - first) DIV per_sequence",
        offset="first_offset + (number - first) % per_sequence * length",
    )
    assigned_chunks = with_runs.filter("first <= number AND number < beyond")
    return flatten_row_struct(
        assigned_chunks.select("row", *slot_cols), ["sequence_id", "offset"]
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences: sequence_id, ids, pieces (offset, length, doc_id, piece)."""
    sorted_chunks = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*columns(pieces=sorted_chunks))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "transform(pieces, own -> struct(own.offset, own.length, own.doc_id, own.piece)) AS pieces",
        )
    )


def _plan_runs(counts: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the packing plan as RUN_SCHEMA rows, each mapping a range of chunk indices to sequence slots."""
    lengths = sorted(counts)
    next_index = dict(
        zip(
            lengths,
            accumulate((counts[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern, num_sequences in plan_packing(counts, capacity):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            start_index = next_index[length]
            next_index[length] += per_sequence * num_sequences
            yield length, start_index, next_index[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += num_sequences
