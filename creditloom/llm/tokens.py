"""Load tokenizer files and expose them as Spark column functions."""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import partial
from importlib.metadata import version
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column

from creditloom.functions import literal
from creditloom.llm.batches import Kernel, split_words, make_text_udf, to_binary

MAX_KNOWN_WORDS = 1_000_000

# Preprocessing steps of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters, whose lowercase forms are stable across Unicode versions, plus an optional period or comma.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


class Tokenizer:
    """A tokenizer loaded from a tokenizers `.json` file or a sentencepiece `.model` file.

    The file is read on the driver and serialized with the tasks. Texts are encoded in full, without added
    special tokens, truncation or padding, and null is treated as empty. Special token strings within a
    text get the library's default handling.
    """

    def __init__(self, path: str | Path):
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self._library = libraries[Path(path).suffix]
        self._file = Path(path).read_bytes()
        self._by_words = self._library == "tokenizers" and _supports_word_encoding(
            json.loads(self._file)
        )

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and the name and version of its library."""
        return hashlib.sha256(
            f"{self._library} {version(self._library)}\n".encode() + self._file
        ).hexdigest()

    def normalised(self, text: str) -> str:
        """Build SQL that normalises `text` without changing its tokens, collapsing whitespace if the tokenizer ignores it."""
        text = f"coalesce({text}, '')"
        whitespace_pattern = literal(r"[\t-\r][\t-\r ]*| [\t-\r ]+")
        return (
            f"trim(regexp_replace({text}, {whitespace_pattern}, ' '))"
            if self._by_words
            else text
        )

    def count(self, text: str) -> Column:
        """Return the number of tokens in the column `text`."""
        return self._column(
            text, lambda ids: ids.value_lengths().cast(pa.int64()), "bigint"
        )

    def ids(self, text: str) -> Column:
        """Return the token ids of the column `text`, serialized as little-endian uint32 values."""
        return self._column(text, _serialize_ids, "binary")

    def kernel(self) -> Kernel:
        """Return a function that encodes an Arrow array of texts into lists of token ids."""
        if self._library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self._file)
            return _make_batched_encoder(
                lambda texts: model.encode(texts, num_threads=1), 16
            )
        # Default to a single thread because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._file)
        model.no_truncation()
        model.no_padding()
        if self._by_words:
            return _WordEncoder(model)
        encode = partial(model.encode_batch_fast, add_special_tokens=False)
        return _make_batched_encoder(
            lambda texts: [encoding.ids for encoding in encode(texts)], 16
        )

    def _column(self, text: str, postprocess: Kernel, returns: str) -> Column:
        def make_kernel() -> Kernel:
            encode = self.kernel()
            return lambda texts: postprocess(encode(texts))

        return make_text_udf(make_kernel, returns)(text)


class _WordEncoder:
    """Encodes each distinct word once and builds each text's token ids from the cached results."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        byte_level_map = str.maketrans(
            {letter: pre_tokenize(letter)[0][0] for letter in LOWERCASE_LETTERS}
        )

        def encode_word(word: str) -> list[int]:
            if word.strip(LOWERCASE_LETTERS):
                return tokenizer.encode(word, add_special_tokens=False).ids
            # Skip preprocessing: it costs twice as much as the model and would only apply the byte-level mapping here.
            return [
                token.id
                for token in tokenize(
                    word if word.isascii() else word.translate(byte_level_map)
                )
            ]

        self._encode = _make_batched_encoder(
            lambda words: list(map(encode_word, words)), 512
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalize_words(words), self._known_ids),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)

    def _known_ids(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > MAX_KNOWN_WORDS
            or self._words.nbytes > 32 * MAX_KNOWN_WORDS
        ):
            self._forget()
        words = words.cast(pa.string())
        cache_idx = np.array(pc.index_in(words, self._words).fill_null(-1))
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        return self._ids.take(cache_idx)


def _supports_word_encoding(config: dict) -> bool:
    """Return whether a text's token ids are the concatenation of its words' ids, regardless of case and whitespace."""
    return (
        (config.get("normalizer") or {}).get("normalizers") == WORD_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _make_batched_encoder(
    encode: Callable[[list[str]], Iterable[list[int]]], batch_size: int
) -> Kernel:
    """Wrap `encode` to run in small batches, since tokenizer libraries use far more memory than the ids they return."""
    list_type = pa.list_(pa.uint32())

    def kernel(texts: pa.Array) -> pa.Array:
        batches = batched(texts.to_numpy(zero_copy_only=False), batch_size)
        return pa.chunked_array(
            [pa.array(encode(list(batch)), list_type) for batch in batches], list_type
        ).combine_chunks()

    return kernel


def _serialize_ids(ids: pa.ListArray) -> pa.Array:
    return to_binary(np.asarray(ids.values, "<u4"), np.asarray(ids.offsets))


def _encode_by_word(texts: pa.Array, encode_words: Kernel) -> pa.Array:
    words, offsets = split_words(texts)
    ids = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Rewrite words like `Word,` as `word ,` to reduce the number of distinct words without changing the token ids."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, PLAIN_WORD_PATTERN), normalized, words
    )
