"""Benchmark decontamination: every passage of the corpus queries a BM25 index of the test items.

The index is broadcast, so the corpus is read once and never shuffled. Terms are word n-grams, compared
ignoring case and punctuation. Passages overlap by half and are twice as long as the longest item, so any
copy of an item is fully contained in some passage. Retrieved candidates are then verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from creditloom.functions import columns, literal
from creditloom.llm.batches import (
    find_run_offsets,
    split_words,
    make_text_udf,
    hash_word_ngrams,
)
from creditloom.llm.bm25 import Bm25Index

MAX_ITEM_BYTES = 64 * 2**20
BYTES_PER_ITEM = 32
LEAK_SCHEMA = """first_word bigint, last_word bigint, score double,
    overlap double, question_overlap double, answer_overlap double"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a passage as leaking a test item.

    The passage must score at least `min_score` for the item. Overlap is the fraction of the item's words covered
    by n-grams found in the passage. A leak requires `min_overlap` with the question and answer combined, or
    `min_part_overlap` with either part, provided that part has at least `min_part_words` words.
    """

    term_words: int = 3
    min_score: float = 0.2
    min_overlap: float = 0.6
    min_part_overlap: float = 0.8
    min_part_words: int = 10


def split_last_sentence(items: DataFrame) -> DataFrame:
    """Split items (item_id, text) into (item_id, question, answer); the last of multiple sentences is the answer."""
    answer = f"regexp_extract(text, {literal(r'(?s)^.*[.?!]\s+(\S.*)$')}, 1)"
    return items.select(
        "item_id",
        *columns(
            question=f"left(text, length(text) - length({answer}))", answer=answer
        ),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Match each row of `docs` (doc_id, text) to the `items` (item_id, question, answer) it leaks, one row per pair.

    Returns doc_id, item_id and the LEAK_SCHEMA fields: the zero-based word span of the item's terms in the best
    passage, its score and its overlaps. Clean documents produce no rows. A null text, question or answer is
    treated as empty, and the overlap with an empty part is null. An item shorter than one n-gram only matches
    a text with no other words. Duplicate documents are each reported, while duplicate items are reported once.
    Other columns are ignored.

    Raises ValueError if the items exceed MAX_ITEM_BYTES in total; split them across multiple runs.
    """
    return docs.select(
        "doc_id", _build_leaks_column(items, rules).alias("leaks")
    ).selectExpr("doc_id", "inline(leaks)")


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks` and return the rest unchanged."""
    docs_with_leaks = docs.select(
        F.struct("*").alias("row"), _build_leaks_column(items, rules).alias("leaks")
    )
    return docs_with_leaks.where("size(leaks) = 0").select("row.*")


def normalize_text(texts: pa.Array) -> pa.Array:
    """Case-fold `texts` and replace everything except letters, combining marks and digits with spaces."""
    return pc.replace_substring_regex(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), r"[^\pL\pM\pN ]+", " "
    )


def _build_leaks_column(items: DataFrame, rules: LeakRules) -> Column:
    """Build an array column of the leaks found in the `text` column."""
    items = (
        items.select("item_id", "question", "answer")
        .fillna("", ["question", "answer"])
        .distinct()
    )
    total_bytes = (
        items.selectExpr(
            f"sum(octet_length(question || answer) + {BYTES_PER_ITEM})"
        ).first()[0]
        or 0
    )
    if total_bytes > MAX_ITEM_BYTES:
        raise ValueError(f"more than {MAX_ITEM_BYTES:,} bytes of test items")
    table = items.selectExpr(
        "item_id", "question", "question || ' ' || answer AS text"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    questions, texts = (
        normalize_text(table[name].combine_chunks()) for name in ("question", "text")
    )
    terms, offsets = hash_word_ngrams(texts, rules.term_words)
    word_counts = [np.diff(split_words(part)[1]) for part in (questions, texts)]
    index_broadcast = items.sparkSession.sparkContext.broadcast(
        (
            tuple(Bm25Index.build(terms, offsets)),
            table["item_id"].to_pylist(),
            terms,
            offsets,
            *word_counts,
        )
    )
    item_id_field = StructField("item_id", items.schema["item_id"].dataType)
    return_type = ArrayType(
        StructType([item_id_field, *StructType.fromDDL(LEAK_SCHEMA)])
    )
    arrow_type = to_arrow_type(return_type)

    def make_kernel():
        index, *fields = index_broadcast.value
        searcher = _LeakSearcher(rules, Bm25Index(*index), *fields)
        return lambda batch: pa.array(searcher.leaks(batch), arrow_type)

    return make_text_udf(make_kernel, return_type)("text")


@dataclass(frozen=True)
class _LeakSearcher:
    """Finds leaks using the BM25 index and each item's id, ordered terms, and question and total word counts."""

    rules: LeakRules
    index: Bm25Index
    item_ids: list
    item_terms: np.ndarray
    item_offsets: np.ndarray
    question_words: np.ndarray
    item_words: np.ndarray

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        hashes, offsets = hash_word_ngrams(normalize_text(texts), self.rules.term_words)
        best_leaks: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, positions, terms in self._queries(hashes, offsets):
            for item_idx, score in self.index.search(terms, self.rules.min_score):
                leak = self._verified(
                    item_idx, hashes[positions], positions - offsets[text_idx]
                )
                if (
                    leak
                    and leak["overlap"]
                    > best_leaks[text_idx].get(item_idx, {"overlap": 0})["overlap"]
                ):
                    best_leaks[text_idx][item_idx] = leak | {
                        "item_id": self.item_ids[item_idx],
                        "score": round(score, 9),
                    }
        return [list(leaks_by_item.values()) for leaks_by_item in best_leaks]

    def _queries(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, list[int]]]:
        """Yield (text index, positions, indexed terms) for each passage whose score upper bound meets the threshold.

        This is the first step of WAND, vectorized over all passages: the pruned passages have no pivot.
        """
        stride = int(np.diff(self.item_offsets).max(initial=1))
        positions, terms = self.index.find(hashes)
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        current_starts = positions - (positions - text_starts) % stride
        previous_starts = np.maximum(current_starts - stride, text_starts)
        pairs = np.unique(
            np.concatenate(
                [previous_starts << 32 | terms, current_starts << 32 | terms]
            )
        )
        starts, terms = pairs >> 32, pairs & (2**32 - 1)
        bounds = find_run_offsets(starts)
        max_scores = np.add.reduceat(self.index.term_max[terms], bounds[:-1])
        for passage_idx in np.flatnonzero(max_scores >= self.rules.min_score):
            start = starts[bounds[passage_idx]]
            text_idx = np.searchsorted(offsets, start, "right") - 1
            passage_positions = np.arange(
                start, min(start + 2 * stride, offsets[text_idx + 1])
            )
            yield text_idx, passage_positions, terms[
                bounds[passage_idx] : bounds[passage_idx + 1]
            ].tolist()

    def _verified(
        self, item_idx: int, passage_terms: np.ndarray, positions: np.ndarray
    ) -> dict | None:
        rules = self.rules
        terms = self.item_terms[
            self.item_offsets[item_idx] : self.item_offsets[item_idx + 1]
        ]
        ngram_size = min(rules.term_words, int(self.item_words[item_idx]))
        covered = np.convolve(np.isin(terms, passage_terms), np.ones(ngram_size)) > 0
        question, answer = np.split(covered, [self.question_words[item_idx]])
        long_parts = [
            part
            for part in (question, answer)
            if len(part) >= max(rules.min_part_words, 1)
        ]
        if covered.mean() < rules.min_overlap and all(
            part.mean() < rules.min_part_overlap for part in long_parts
        ):
            return None
        matched_positions = positions[np.isin(passage_terms, terms)]
        return {
            "first_word": matched_positions[0],
            "last_word": matched_positions[-1] + ngram_size - 1,
            "overlap": covered.mean(),
            "question_overlap": question.mean() if len(question) else None,
            "answer_overlap": answer.mean() if len(answer) else None,
        }
