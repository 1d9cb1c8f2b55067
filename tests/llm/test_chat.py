"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

import pytest

from creditloom.llm import chat, queries
from creditloom.llm.corpus import read_table
from creditloom.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import index_by_key, collect_records

FRAGMENTS = [
    *"<|>\\/[\n😀",
    "s>",
    "</s>",
    "<s>",
    "INST]",
    "[/INST]",
    chat.TURN,
    chat.CONTENT,
]


def make_text_turns_df(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    return chat.with_text_parts(with_conflicting_columns(turns_df))


def make_multipart_turns_df(spark, rows):
    return create_small_df(
        spark, rows, f"conv_id bigint, turn int, role string, parts {chat.PARTS_SCHEMA}"
    )


def sha256(texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "See <|image_1|>"},
    ]
    (row,) = collect_records(
        chat.format_chats(
            make_multipart_turns_df(
                spark,
                [(1, 7, "assistant", assistant_parts), (1, 3, "user", user_parts)],
            )
        )
    )
    assert row["text"] == (
        "<|turn|>user<|content|>Compare\n<|image_1|>\n<|audio_2|></s>"
        "<|turn|>assistant<|content|><|document_3|>\nSee <\\|image_1|></s>"
    )
    attachments = [
        (attachment["uri"], attachment["turn"], attachment["tokens"])
        for attachment in row["attachments"]
    ]
    assert (
        attachments == [("a.png", 3, 6), ("b.wav", 3, 26), ("c.pdf", 7, 1024)]
        and row["attachment_tokens"] == 1056
    )
    assert all(
        row["text"].startswith(
            "<|{type}_{ordinal}|>".format(**attachment), attachment["start"]
        )
        for attachment in row["attachments"]
    )
    assert [
        row["text"][span["start"] :][: span["length"]] for span in row["loss_spans"]
    ] == ["See <\\|image_1|>"]


def test_malformed_and_unknown_parts_fall_back_to_defaults(spark):
    edge_case_parts = [
        None,
        {"type": "video", "uri": "v.mp4"},
        {"type": "image", "width": -5, "height": -5},
        {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "audio", "seconds": float("inf")},
        {"text": "untyped"},
    ]
    formatted_df = chat.format_chats(
        make_multipart_turns_df(
            spark,
            [(1, 0, "user", edge_case_parts), (1, 1, "user", []), (1, 2, "user", None)],
        )
    )
    (row,) = collect_records(formatted_df)
    placeholders = (
        "\n<|document_1|>\n<|image_2|>\n<|image_3|>\n<|audio_4|>\n<|audio_5|>\nuntyped"
    )
    assert chat.parse_turns(row["text"]) == [
        ("user", placeholders),
        ("user", ""),
        ("user", ""),
    ]
    assert {attachment["tokens"] for attachment in row["attachments"]} == {256}


def test_custom_visitor_overrides_token_count(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def image(self, part: str) -> str:
            return self.attachment("image", part, "576")

    turns_df = make_multipart_turns_df(
        spark, [(1, 0, "user", [{"type": "image", "width": 1, "height": 1}])]
    )
    assert (
        chat.format_chats(turns_df, FixedImageTokensVisitor()).first().attachment_tokens
        == 576
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("record_chars", [chat.RECORD_CHARS, 300])
def test_round_trip_preserves_arbitrary_text(spark, record_chars):
    rng = random.Random(1)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    texts = [*EDGE_CASE_TEXTS, *(generate_adversarial_text() for _ in range(900))]
    turns = [
        (
            max(rng.randrange(60), 20),
            turn,
            rng.choice(["assistant", generate_adversarial_text()]),
            text,
        )
        for turn, text in enumerate(texts)
    ]
    formatted_df = chat.format_chats(
        make_text_turns_df(spark, reversed(turns)), record_chars=record_chars
    )
    digests = index_by_key(chat.compute_round_trip_digests(formatted_df), "conv_id")
    assert digests.keys() == {turn[0] for turn in turns}
    for conv_id, row in digests.items():
        conv_turns = [
            (role, text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(conv_turns),
            sha256(f"{role}\n{text}\n" for role, text in conv_turns),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )
    assert (formatted_df.filter("conv_id = 20").count() > 20) == (record_chars == 300)


def test_preserves_turns_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    (row,) = collect_records(
        chat.format_chats(make_text_turns_df(spark, [*rows, rows[1]]))
    )
    assert chat.parse_turns(row["text"]) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_empty_input_returns_no_records(spark):
    assert chat.compute_round_trip_digests(
        chat.format_chats(make_text_turns_df(spark, []))
    ).isEmpty()


def test_query_formats_every_turn(spark, dirty_data):
    formatted_rows = queries.formatted_chats(spark, dirty_data).collect()
    turns_df = read_table(spark, dirty_data, "conversations")
    assert (
        sum(len(chat.parse_turns(row.text)) for row in formatted_rows)
        == turns_df.count()
    )
