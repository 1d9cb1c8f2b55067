"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.session import create_small_df

# Two synthetic languages, each defined as (common words, syllables used to generate all other words).
LANGUAGES = {
    "aa": (
        "ka lo mi na pu ta".split(),
        "ka lo mi na pu ta ku li mo ni pa tu wa he".split(),
    ),
    "zz": (
        "der ez ström vrg üb sch".split(),
        "der ez ström vrg üb sch grz eck berg ßt zw ör ds ff".split(),
    ),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """row key id group block size length score kept words shard slot offset sequence_id point weight order host
    path rule verdict digest content n_tokens text_id text_hash leaks prediction lang_pred record part ids""".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    common_words, syllables = LANGUAGES[lang]
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\u00a0joined words\u2003here",
    "İSTANBUL \u212aelvin ΣΊΣΥΦΟΣ e\u0301 😀 中文 \x00 end",
    "x" * 20_000,
    generate_text(0, 30_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add unused columns with collision-prone names, as maps so they cannot be compared or hashed."""
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.select(
        "*",
        *(F.create_map(F.lit(name), F.lit(1)).alias(name) for name in extra_columns),
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, lang) rows and add conflicting columns."""
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "doc_id bigint, text string, lang string"
        ).coalesce(3)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "aa"
) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents_df(
        spark, ((doc_id, text, lang) for doc_id, text in enumerate(texts))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
