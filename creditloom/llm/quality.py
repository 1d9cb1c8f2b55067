"""Quality filters that compare a document's character and common-word distributions with those of its language.

Implemented entirely in Spark SQL. The first pass over the texts finds each language's common words and the
second reduces each text to a few counts. Reference histograms and filter decisions are derived from those counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal, one_of
from creditloom.llm.corpus import let, record
from creditloom.session import collect_bounded, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# All matches of WORD_PATTERN in `text`. Splitting on a single character lets Java bypass the regex engine.
WORDS_EXPR = r"array_remove(split(regexp_replace(text, '[\t-\r]', ' '), ' '), '')"
SYMBOLS = "#*$%&|<>"
# Each character of a word goes to the first matching class. Two extra classes cover other characters and whitespace.
CHARACTER_CLASSES = {
    "lower": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "upper": r"\p{L}",
    "digit": r"\p{N}",
    "symbol": f"[{SYMBOLS}]",
    "punctuation": r"\p{P}",
}
N_CLASSES = len(CHARACTER_CLASSES) + 2
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    To allow for sampling noise in short documents, each squared distance threshold is increased by its
    `noise` factor times the number of bins, divided by the document's character or word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 20
    min_documents: int = 5
    max_char_distance: float = 0.17
    char_noise: float = 1.0
    max_word_distance: float = 0.25
    word_noise: float = 0.4


def common_words(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, list[str]]:
    """Return the top words by document frequency for each non-null `lang`, each in at least `min_documents` documents."""
    doc_words = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", f"explode(array_distinct({WORDS_EXPR})) AS word"
    )
    doc_frequencies = (
        doc_words.groupBy("lang", "word")
        .count()
        .filter(f"count >= {rules.min_documents}")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS place"
    )
    top_words = doc_frequencies.selectExpr("lang", rank_expr, "word").filter(
        f"place <= {rules.common_words}"
    )
    vocabularies: dict[str, list[str]] = {}
    for lang, _, word in sorted(
        collect_bounded(top_words, MAX_LANGUAGES * rules.common_words, "common words")
    ):
        vocabularies.setdefault(lang, []).append(word)
    return vocabularies


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs` (doc_id, text, lang), including duplicate rows and null ids.

    Returns doc_id, BASE_COUNTS, base_failed (too few words, or too many in repeated trigrams), kept,
    reference_lang, char_distance, word_distance and text_hash. A document is kept if it passes the base
    rules and both distances are within their thresholds.

    Each text is compared with the language it shares the most common words with (ties are broken by name), so a
    null or incorrect `lang` is not penalised. Null text is treated as empty. If a text has no words or the corpus
    provides no reference, the distances are null and only the base rules apply. Other columns are ignored.
    """
    vocabularies = common_words(docs, rules)
    texts = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "coalesce(text, '') AS text"
    )
    profiles = materialize(
        texts.selectExpr(
            "doc_id",
            "text_hash",
            f"inline(array({_text_profile_expr(vocabularies, rules.common_words)}))",
        )
    ).selectExpr(
        "*",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )
    with_distances = profiles.join(
        F.broadcast(_build_reference_histograms(profiles, rules.common_words)),
        "reference_lang",
        "left",
    ).select(
        "*",
        *columns(
            char_distance=_js_distance_expr("char_counts", "n_chars", "char_shares"),
            word_distance=_js_distance_expr("word_counts", "n_words", "word_shares"),
        ),
    )
    n_word_bins = rules.common_words + 1
    is_char_outlier = _exceeds_limit(
        "char_distance",
        rules.max_char_distance,
        rules.char_noise * N_CLASSES,
        "n_chars",
    )
    is_word_outlier = _exceeds_limit(
        "word_distance",
        rules.max_word_distance,
        rules.word_noise * n_word_bins,
        "n_words",
    )
    return with_distances.selectExpr(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        f"(base_failed OR {is_char_outlier} OR {is_word_outlier}) IS NOT TRUE AS kept",
        "reference_lang",
        "char_distance",
        "word_distance",
        "text_hash",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns."""
    rejected_keys = (
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .selectExpr("struct(doc_id, text_hash) AS key")
        .distinct()
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS row", "struct(doc_id, xxhash64(text) AS text_hash) AS key"
    )
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")


def _text_profile_expr(vocabularies: dict[str, list[str]], vocab_size: int) -> str:
    """Build SQL for a struct of all counts for `text`. The last bin of `word_counts` counts out-of-vocabulary words."""
    # Count each class by stripping it and comparing lengths. Strip a-z first so most letters skip Unicode lookups.
    strip_exprs = {"unusual": "regexp_replace(joined, '[a-z]+', '')"}
    class_counts = {}
    previous, remaining = "joined", "unusual"
    for name, pattern in CHARACTER_CLASSES.items():
        strip_exprs[f"without_{name}"] = (
            f"regexp_replace({remaining}, {literal(pattern + '+')}, '')"
        )
        class_counts[name] = f"length({previous}) - length(without_{name})"
        previous = remaining = f"without_{name}"

    padded_vocabs = [
        words + [""] * (vocab_size - len(words)) for words in vocabularies.values()
    ]
    vocabs_expr = f"CAST({literal(padded_vocabs)} AS array<array<string>>)"
    all_common_words = sorted(
        {word for words in vocabularies.values() for word in words}
    )
    return let(
        record(
            n_words="bigint(size(words))",
            word_chars="bigint(length(joined))",
            n_symbols=f"bigint({class_counts['symbol']})",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            n_repeat_words=f"bigint({_repeated_word_count_expr()})",
            n_chars="length(text)",
            char_counts=f"array({', '.join(class_counts.values())}, length({remaining}), length(text) - length(joined))",
            reference_lang=f"get(CAST({literal(list(vocabularies))} AS array<string>), nearest)",
            word_counts="array_append(counts, aggregate(counts, size(words), (others, count) -> others - count))",
        ),
        words=WORDS_EXPR,
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
        joined="concat_ws('', words)",
        **strip_exprs,
        common=f"filter(words, word -> {one_of('word', all_common_words)})",
        present="array_distinct(common)",
        hits=f"transform({vocabs_expr}, list -> size(array_intersect(list, present)))",
        nearest="int(array_position(hits, array_max(hits))) - 1",
        counts=f"transform(get({vocabs_expr}, nearest), word -> size(common) - size(array_remove(common, word)))",
    )


def _repeated_word_count_expr() -> str:
    """Build SQL that counts the `words` covered by a repeated trigram. Sorting makes duplicate trigrams adjacent.

    All trigrams are sorted as integers, with a hash in the high bits and the start index in the low bits.
    Only those with matching hashes are then sorted as strings.
    """
    return let(
        "size(array_distinct(flatten(transform(starts, start -> array(start, start + 1, start + 2)))))",
        keys="""sort_array(transform(slice(words, 3, size(words)),
            (third, i) -> shiftleft(xxhash64(words[i], words[i + 1], third), 32) | i))""",
        twins="filter(sequence(0, size(keys)), i -> shiftright(get(keys, i) ^ get(keys, i + 1), 32) = 0)",
        twin_keys="array_union(transform(twins, i -> keys[i]), transform(twins, i -> keys[i + 1]))",
        suspects=f"transform(twin_keys, key -> int(key & {2**31 - 1}))",
        placed="sort_array(transform(suspects, i -> concat_ws(' ', words[i], words[i + 1], words[i + 2], string(i))))",
        windows="transform(placed, entry -> substring_index(entry, ' ', 3))",
        repeated="filter(placed, (entry, i) -> windows[i] = get(windows, i - 1) OR windows[i] = get(windows, i + 1))",
        starts="transform(repeated, entry -> int(substring_index(entry, ' ', -1)))",
    )


def _build_reference_histograms(profiles: DataFrame, vocab_size: int) -> DataFrame:
    """Compute each language's mean histograms over all distinct texts that pass the base rules.

    Each text is weighted by its fraction of common words, so junk text has little effect on the reference.
    """
    distinct_profiles = profiles.filter("NOT base_failed").drop("doc_id").distinct()
    weighted = distinct_profiles.selectExpr(
        "*", f"1 - word_counts[{vocab_size}] / n_words AS weight"
    ).filter("weight > 0")

    def mean_histogram_expr(counts_col: str, total_col: str, n_bins: int) -> str:
        return f"array({', '.join(f'sum(weight * {counts_col}[{i}] / {total_col}) / sum(weight)' for i in range(n_bins))})"

    return weighted.groupBy("reference_lang").agg(
        *columns(
            char_shares=mean_histogram_expr("char_counts", "n_chars", N_CLASSES),
            word_shares=mean_histogram_expr("word_counts", "n_words", vocab_size + 1),
        )
    )


def _js_distance_expr(counts_col: str, total_col: str, reference_col: str) -> str:
    bin_term = " + ".join(
        f"IF({prob} > 0, {prob} * log2(2 * {prob} / (p + q)), 0)" for prob in "pq"
    )
    terms = f"zip_with(transform({counts_col}, count -> count / {total_col}), {reference_col}, (p, q) -> {bin_term})"
    divergence = f"aggregate({terms}, 0D, (sum, term) -> sum + term) / 2"
    return f"IF(n_words > 0, round(sqrt(abs({divergence})), 6), NULL)"


def _exceeds_limit(
    distance_col: str, limit: float, noise: float, sample_size_col: str
) -> str:
    return f"{distance_col} > sqrt({literal(float(limit) ** 2)} + try_divide({literal(float(noise))}, {sample_size_col}))"
