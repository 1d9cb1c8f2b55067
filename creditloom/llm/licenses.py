"""License detection: an exact containment join between text blocks and license notices, entirely in Spark SQL.

Blocks and notices are sets of tokens. Tokens are word bigrams, which distinguish "CC BY-NC" from
"CC BY-SA" far better than unigrams. Blocks overlap by half and are twice as long as the longest
notice, so a notice is fully contained in some block regardless of line wrapping.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal, one_of
from creditloom.llm.corpus import ascii_lower, let, matches, record
from creditloom.session import materialize, create_small_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_TOKENS = 100_000
PREFIX_SCHEMA = (
    "rank int, template int, label string, position int, wanted array<int>, needed int"
)

# License names matched as exact word sequences, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Standard notices and short forms of public licenses, and their labels.
TEMPLATES = PHRASES | {
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction': "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}


class LicenseScan:
    """Scans `docs` (doc_id, text) once and derives `matches` and `labels` from the result.

    A block matches a template if it contains at least `percent` of the template's tokens. Each row is scanned
    independently, including duplicate rows and null ids. Null text is treated as empty. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Mapping[str, str] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        percent: int = 80,
    ):
        self._templates = [
            (label, _extract_bigrams(text)) for text, label in templates.items()
        ]
        sizes = [len(tokens) for _, tokens in self._templates]
        if not (
            sizes
            and min(sizes) > 0
            and sum(sizes) <= MAX_TEMPLATE_TOKENS
            and 0 < percent <= 100
        ):
            raise ValueError(
                f"need templates of 2 or more words, {MAX_TEMPLATE_TOKENS:,} in all, and 1 to 100 percent"
            )
        self._percent = percent
        self._stride = max(len(tokenize_words(text)) for text in templates)
        self._vocabulary = sorted(
            {token for _, tokens in self._templates for token in tokens}
        )
        scan_expr = f"inline(array({_match_positions_expr(phrases, self._vocabulary)}))"
        self._scanned = materialize(
            docs.selectExpr("doc_id", scan_expr).withColumn(
                "id", F.monotonically_increasing_id()
            )
        )

    def matches(self) -> DataFrame:
        """Return matching block-template pairs: doc_id, the block's first_word, template index, label, containment."""
        return self._matches().drop("id")

    def labels(self) -> DataFrame:
        """Summarize license matches, one row per document.

        Returns doc_id, n_words, n_base (number of phrase matches), first_word and last_word (their minimum and
        maximum zero-based start positions, or null), base_labels (phrase labels), labels (phrase and template
        labels), both sorted and comma-separated, and score (the highest containment of any match, or 0).
        """
        doc_matches = (
            self._matches()
            .groupBy("id")
            .agg(*columns(found="collect_set(label)", best="max(containment)"))
        )
        return self._scanned.join(doc_matches, "id", "left").select(
            "doc_id",
            "n_words",
            *columns(
                n_base="bigint(size(places))",
                first_word="array_min(places.start)",
                last_word="array_max(places.start)",
                base_labels="array_join(sort_array(array_distinct(places.label)), ',')",
                labels="array_join(sort_array(array_union(places.label, coalesce(found, array()))), ',')",
                score="coalesce(best, 0D)",
            ),
        )

    def _matches(self) -> DataFrame:
        spark = self._scanned.sparkSession
        hits = self._scanned.selectExpr("id", "doc_id", "inline(hits)")
        token_counts = dict(hits.groupBy("token").count().collect())
        tokens_by_frequency = sorted(
            self._vocabulary, key=lambda token: token_counts.get(token, 0)
        )
        ranks = {token: rank for rank, token in enumerate(tokens_by_frequency)}

        block_idx = f"start DIV {self._stride}"
        blocks = (
            hits.join(
                F.broadcast(
                    create_small_df(spark, ranks.items(), "token string, rank int")
                ),
                "token",
            )
            .selectExpr(
                "id",
                "doc_id",
                "rank",
                f"explode(sequence(greatest({block_idx} - 1, 0), {block_idx})) AS block",
            )
            .groupBy("id", "doc_id", "block")
            .agg(*columns(held="sort_array(collect_set(rank))"))
        )
        prefixes = F.broadcast(
            create_small_df(spark, self._prefixes(ranks), PREFIX_SCHEMA)
        )
        length_filter = "size(held) >= needed"
        positional_filter = "size(held) - place >= needed"
        is_first_common_token = (
            "NOT arrays_overlap(slice(held, 1, place), slice(wanted, 1, position))"
        )
        return (
            blocks.selectExpr("*", "posexplode(held) AS (place, rank)")
            .join(prefixes, "rank")
            .filter(
                f"{length_filter} AND {positional_filter} AND {is_first_common_token}"
            )
            .selectExpr("*", "size(array_intersect(held, wanted)) AS shared")
            .filter("shared >= needed")
            .selectExpr(
                "id",
                "doc_id",
                f"block * {self._stride} AS first_word",
                "template",
                "label",
                "shared / size(wanted) AS containment",
            )
        )

    def _prefixes(self, ranks: dict[str, int]) -> list[tuple]:
        """Build prefix filter rows from each template's rarest tokens. A matching block must contain at least one."""
        rows = []
        for template_idx, (label, tokens) in enumerate(self._templates):
            token_ranks = sorted(ranks[token] for token in tokens)
            min_overlap = -(-self._percent * len(token_ranks) // 100)
            prefix = token_ranks[: len(token_ranks) - min_overlap + 1]
            rows += [
                (rank, template_idx, label, pos, token_ranks, min_overlap)
                for pos, rank in enumerate(prefix)
            ]
        return rows


def tokenize_words(text: str) -> list[str]:
    """Split a template or phrase into words, using the same tokenization as the scan."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _extract_bigrams(text: str) -> set[str]:
    words = tokenize_words(text)
    return {
        f"{first} {second}" for first, second in zip(words, words[1:], strict=False)
    }


def _match_positions_expr(phrases: Mapping[str, str], vocabulary: list[str]) -> str:
    """Build a SQL expression locating phrases and template tokens in `text`. Other tokens cannot add to an overlap."""
    match_arrays = ["CAST(array() AS array<struct<start: bigint, label: string>>)"]
    for phrase, label in phrases.items():
        is_match = " AND ".join(
            f"get(words, i + {k}) = {literal(word)}"
            for k, word in enumerate(tokenize_words(phrase))
        )
        match_struct = record(start="bigint(i)", label=literal(label))
        match_arrays.append(
            f"transform(filter(starts, i -> {is_match}), i -> {match_struct})"
        )
    first_words = sorted({tokenize_words(text)[0] for text in (*phrases, *vocabulary)})
    token = "concat(words[i], ' ', get(words, i + 1))"
    return let(
        record(
            n_words="bigint(size(words))",
            places=f"concat({', '.join(match_arrays)})",
            hits=f"transform(filter(starts, i -> {one_of(token, vocabulary)}), i -> {record(start='i', token=token)})",
        ),
        words=matches(ascii_lower("text"), WORD_PATTERN),
        starts=f"filter(sequence(0, size(words)), i -> {one_of('get(words, i)', first_words)})",
    )
