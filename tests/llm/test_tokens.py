import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import queries, tokens
from creditloom.llm.corpus import read_table
from creditloom.llm.token_cache import TokenCountCache
from creditloom.llm.tokens import Tokenizer, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, documents
from tests.support import index_by_key

TOKENIZER_FILES = [queries.TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0.,!'sAÉßİΣ7\u0301",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]


def load_reference_encoder(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def test_per_word_encoding_matches_reference_encoder(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 50)
    kernel = tokenizer.kernel()
    encode = load_reference_encoder(queries.TOKENIZER_FILE)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        assert kernel(pa.array(texts)).to_pylist() == list(map(encode, texts))

    assert_token_ids_match()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_encoder(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, "  a  b\n\nc ", "a b c", "a<|endoftext|> </s> <s>b"]
    counts_df = TokenCountCache(spark, str(tmp_path)).count(
        documents(spark, texts), Tokenizer(tokenizer_path(name))
    )
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(counts_df.collect()) == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, tokenizer
):
    cache = TokenCountCache(spark, str(tmp_path))
    first_batch_df = make_documents_df(
        spark,
        [(1, "a b", None), (1, "a b", None), (None, " a\n b", None), (2, "c", None)],
    )
    assert sorted(
        row.n_tokens for row in cache.count(first_batch_df, tokenizer).collect()
    ) == [1, 2, 2, 2]
    assert cache.table.read().count() == 2

    # Negate the cached counts to verify that cache hits are not re-encoded.
    cache.table.replace(
        cache.table.read().selectExpr("tokenizer", "digest", "-n_tokens AS n_tokens")
    )
    second_batch_df = documents(spark, ["c", "d e f"])
    for _ in range(2):
        reopened_cache = TokenCountCache(spark, str(tmp_path))
        assert sorted(reopened_cache.count(second_batch_df, tokenizer).collect()) == [
            (0, 1, -1),
            (1, 5, 3),
        ]
        assert (cache.table.version, cache.table.read().count()) == (2, 3)
    assert sorted(
        cache.count(
            second_batch_df, Tokenizer(tokenizer_path(TOKENIZER_FILES[1]))
        ).collect()
    ) == [(0, 1, 1), (1, 5, 3)]


def test_concurrent_cache_appends_do_not_duplicate_output_rows(
    spark, tmp_path, tokenizer, monkeypatch
):
    docs_df = documents(spark, ["a b", "c"])
    cache, concurrent_cache = (TokenCountCache(spark, str(tmp_path)) for _ in range(2))
    original_append = cache.table.append

    def append_after_concurrent_write(counts_df):
        concurrent_cache.count(docs_df, tokenizer)
        original_append(counts_df)

    monkeypatch.setattr(cache.table, "append", append_after_concurrent_write)
    assert sorted(cache.count(docs_df, tokenizer).collect()) == [(0, 3, 2), (1, 1, 1)]


def test_empty_input_does_not_write_to_cache(spark, tmp_path, tokenizer):
    cache = TokenCountCache(spark, str(tmp_path))
    assert (
        cache.count(documents(spark, []), tokenizer).isEmpty()
        and cache.table.version == -1
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer("vocabulary.txt")


def test_query_counts_tokens_for_every_document(spark, dirty_data):
    encode = load_reference_encoder(queries.TOKENIZER_FILE)
    results = index_by_key(queries.document_token_counts(spark, dirty_data), "doc_id")
    expected_counts = {
        row.doc_id: len(encode(row.text or ""))
        for row in read_table(spark, dirty_data, "documents").collect()
    }
    actual = {
        doc_id: (row["n_tokens"], row["over_limit"]) for doc_id, row in results.items()
    }
    assert actual == {
        doc_id: (count, count > 2048) for doc_id, count in expected_counts.items()
    }
