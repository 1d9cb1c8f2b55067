"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's reference text. The phrase count times
the bits needed to encode a position in the reference estimates the cross-entropy. The language with the
lowest estimate is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions import literal, random_ticket, random_unit
from creditloom.llm.automaton import count_phrases, build_suffix_automaton
from creditloom.llm.batches import from_binary, make_text_udf
from creditloom.llm.corpus import matches, flatten_row_struct
from creditloom.session import collect_bounded, create_small_df

UNDETERMINED = "und"
PASSAGE_CHARS = 256
MAX_LANGUAGES = 250
LETTER_PATTERN = r"\p{L}"
REFERENCE_SCHEMA = "lang string, size bigint, moves binary"


@dataclass(frozen=True)
class LanguageModel:
    """The byte length and suffix automaton of each language's reference text, sorted by language name."""

    languages: list[str]
    lengths: list[int]
    automata: list[np.ndarray]

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, sample_passages: int = 256
    ) -> "LanguageModel":
        """Fit on the rows of `labeled_docs` (text, lang) that have a non-null `lang` and at least one letter.

        Each language's reference text is a sample of at most `sample_passages` distinct passages of PASSAGE_CHARS
        characters. Sampling hashes only the text, so it is independent of duplicates and partitioning.
        """
        spark = labeled_docs.sparkSession
        valid_docs = labeled_docs.filter(
            f"lang IS NOT NULL AND text RLIKE {literal(LETTER_PATTERN)}"
        ).select("lang", "text")
        counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
        rates = [
            (lang, 2 * sample_passages / n)
            for lang, n in collect_bounded(counts, MAX_LANGUAGES, "languages")
        ]
        with_rates = valid_docs.join(
            F.broadcast(create_small_df(spark, rates, "lang string, rate double")),
            "lang",
        )
        window_spec = f"PARTITION BY lang ORDER BY {random_ticket('passage', 'reference')}, passage"
        passages = (
            with_rates.filter(f"{random_unit('text', 'reference')} < rate")
            .selectExpr(
                "lang",
                f"explode({matches('text', f'(?s).{{1,{PASSAGE_CHARS}}}')}) AS passage",
            )
            .filter(f"passage RLIKE {literal(LETTER_PATTERN)}")
            .distinct()
            .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
            .filter(f"place <= {sample_passages}")
        )
        references = sorted(
            passages.groupBy("lang")
            .applyInArrow(_build_reference_automaton, REFERENCE_SCHEMA)
            .collect()
        )
        automata = [
            np.frombuffer(row.moves, np.int32).reshape(-1, 3) for row in references
        ]
        return cls(
            [row.lang for row in references], [row.size for row in references], automata
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` for each document's full `text`, replacing existing columns with those names.

        The score ranges from 0 to 1: it is the predicted language's softmax probability, where each extra phrase
        makes a language e times less likely. Ties are broken by language name. Texts that are null or have no letters
        get `und` with score 0, as do all texts if the model has no languages. Rows are neither dropped nor merged.
        """
        predictions = docs.select(
            F.struct("*").alias("row"), self._prediction(docs).alias("prediction")
        )
        return flatten_row_struct(
            predictions.select("row", "prediction.*"), ["lang_pred", "score"]
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`."""
        predictions = docs.select(
            F.struct("*").alias("row"), self._prediction(docs).alias("prediction")
        )
        is_identified = f"prediction.lang_pred <> '{UNDETERMINED}' AND prediction.score >= {literal(float(min_score))}"
        return predictions.filter(is_identified).select("row.*")

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return lang_pred and score for an Arrow array of texts."""
        lang_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(texts, LETTER_PATTERN)
            )
            phrase_counts = count_phrases(
                *from_binary(normalize_text(texts.take(valid_indices)), np.uint8),
                self.automata,
            )
            bits_per_phrase = np.log2(np.array(self.lengths) + 1)
            bits = phrase_counts * bits_per_phrase[:, None]
            lang_indices[valid_indices] = bits.argmin(axis=0)
            scores[valid_indices] = 1 / np.exp(
                (bits.min(axis=0) - bits) / bits_per_phrase.mean()
            ).sum(axis=0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(lang_indices + 1)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _prediction(self, docs: DataFrame) -> Column:
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.languages, self.lengths, self.automata)
        )
        return make_text_udf(
            lambda: LanguageModel(*model_broadcast.value).predict,
            "lang_pred string, score double",
        )("text")


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase `texts` and collapse each run of characters other than letters and combining marks to one space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*| [^\pL\pM]+", " "
    )


def _build_reference_automaton(passages: pa.Table) -> pa.Table:
    joined_text = " ".join(passages.sort_by("place")["passage"].to_pylist())
    reference = normalize_text(pa.array([joined_text]))[0].as_py().encode()
    transitions = build_suffix_automaton(reference).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "size": [len(reference)], "moves": [transitions]}
    )
