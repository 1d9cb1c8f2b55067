"""Suffix automaton construction and vectorized greedy parsing of text batches."""

from collections.abc import Iterable

import numpy as np

from creditloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Chunk size in bytes. Chunks are parsed in lockstep, and a phrase never crosses a chunk boundary.
STRETCH = 1024


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of `text` and return its transitions as (state, byte, next state) rows.

    Paths from state 0 correspond to the substrings of `text`.
    """
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for symbol in text:
        state, new_state = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[last] + 1)
        last = new_state
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[new_state] = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[new_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    triples = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(triples, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: Iterable[np.ndarray]
) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse, per automaton and text.

    `offsets` delimits the texts in the byte array `data`. An unknown byte counts as its own phrase.
    """
    chunk_counts = -(-np.diff(offsets) // STRETCH)
    text_ids = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
    starts = offsets[text_ids] + STRETCH * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    lengths = np.minimum(offsets[text_ids + 1] - starts, STRETCH)
    longest_first = np.argsort(-lengths, kind="stable")
    starts, text_ids = starts[longest_first], text_ids[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    symbols_by_step = [
        data[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    counts = []
    for transitions in automata:
        table, byte_to_column, dead_state_offset = _build_transition_table(transitions)
        row_offsets = np.full(len(starts), dead_state_offset)
        phrase_counts = np.zeros(len(starts), np.int32)
        for symbols in symbols_by_step:
            entries = table.take(
                row_offsets[: len(symbols)] + byte_to_column.take(symbols)
            )
            phrase_counts[: len(symbols)] += entries & 1
            row_offsets = entries >> 1
        counts.append(np.bincount(text_ids, phrase_counts, len(chunk_counts)))
    return np.array(counts)


def _build_transition_table(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the flat state-by-byte transition table, the byte-to-column map and the dead state's row offset.

    The dead state has no transitions in the automaton. Each entry is twice the next state's row offset,
    plus one if the byte starts a new phrase.
    """
    state, symbol, target = moves.T
    in_alphabet = np.bincount(symbol, minlength=256) > 0
    byte_to_column = np.cumsum(in_alphabet) * in_alphabet
    width = int(byte_to_column.max()) + 1
    dead_state = int(target.max(initial=0)) + 1
    restart_row = np.full(width, 2 * width * dead_state + 1, np.int32)
    restart_row[byte_to_column[symbol[state == 0]]] = 2 * width * target[state == 0] + 1
    table = np.tile(restart_row, dead_state + 1)
    table[state * width + byte_to_column[symbol]] = 2 * width * target
    return table, byte_to_column, dead_state * width
