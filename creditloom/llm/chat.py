r"""Format chat turns with typed content parts as training records with a loss mask.

A turn is rendered as `<|turn|>ROLE<|content|>PARTS</s>`, with its parts separated by newlines. Images, audio
and documents are rendered as placeholders such as `<|image_1|>`, numbered sequentially within the record.
Control tokens in text are escaped with a backslash after their first character, so `</s>` becomes `<\/s>`
and `<\/s>` becomes `<\\/s>`. This prevents turn injection, and `unescape` restores the original text exactly.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions import columns, literal, one_of
from creditloom.llm.corpus import record
from creditloom.operators.ordering import with_running_totals
from creditloom.session import materialize

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"
# Matches the first character of `<|`, `<s>`, `</s>`, `[INST]` or `[/INST]`, whether or not backslashes follow it.
CONTROL_TOKEN_PATTERN = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))"

PART_TYPES = ("text", "image", "audio", "document")
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

TURN_SORT_KEY = "struct(turn IS NULL, turn, role, parts)"
RECORD_CHARS = 4_000_000
MAX_BROADCAST_CONVERSATIONS = 1_000_000


@dataclass(frozen=True)
class PartVisitor:
    """Builds SQL that flattens a content part into its escaped text, or its URI and model token count.

    Each part type has its own method; override one for a model that counts tokens differently. An
    attachment whose dimensions, duration or page count are missing or not positive counts as `unmeasured_tokens`.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    unmeasured_tokens: int = 256

    def visit(self, part: str) -> str:
        """Dispatch on the part's type. An unknown type is treated as a document if it has a `uri`, else as text."""
        fallback_type = f"IF({part}.uri IS NULL, 'text', 'document')"
        cases = " ".join(
            f"WHEN '{name}' THEN {getattr(self, name)(part)}" for name in PART_TYPES
        )
        return f"CASE IF({one_of(f'{part}.type', PART_TYPES)}, {part}.type, {fallback_type}) {cases} END"

    def text(self, part: str) -> str:
        return record(
            type="'text'",
            text=_escape_expr(f"{part}.text"),
            uri="string(NULL)",
            tokens="0L",
        )

    def image(self, part: str) -> str:
        patches_x, patches_y = (
            f"ceil(greatest({part}.{dim}, 0) / {self.patch_pixels})"
            for dim in ("width", "height")
        )
        return self.attachment("image", part, f"{patches_x} * {patches_y}")

    def audio(self, part: str) -> str:
        return self.attachment(
            "audio", part, f"ceil({part}.seconds * {self.tokens_per_second})"
        )

    def document(self, part: str) -> str:
        return self.attachment(
            "document", part, f"{part}.pages * {self.tokens_per_page}L"
        )

    def attachment(self, part_type: str, part: str, tokens: str) -> str:
        token_count = f"bigint(IF(try_cast({tokens} AS int) > 0, {tokens}, {self.unmeasured_tokens}))"
        return record(
            type=literal(part_type), text="''", uri=f"{part}.uri", tokens=token_count
        )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's plain `text` in the `parts` column that `format_chats` expects."""
    part = "struct('text', text, NULL, NULL, NULL, NULL, NULL)"
    return turns.withColumn("parts", F.expr(f"CAST(array({part}) AS {PARTS_SCHEMA})"))


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    record_chars: int = RECORD_CHARS,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, parts of type PARTS_SCHEMA) as one record per conversation.

    Returns conv_id, record, n_turns, text, loss_spans (zero-based start and length, in code points, of each text
    part of `trained_role`), attachments (ordinal, type, uri, turn, start, tokens) and attachment_tokens.

    A conversation longer than `record_chars` characters is split at turn boundaries into records numbered
    in ascending order, so that no task collects an unbounded conversation. Null turn numbers sort last,
    ties are broken by role and content, and duplicate rows are kept as repeated turns. A null role, text,
    part or list of parts is treated as empty. Rows with a null conv_id form one conversation. Other columns
    are ignored.
    """
    flattened_df = turns.select(
        "conv_id",
        "turn",
        "role",
        *columns(
            trained=f"role <=> {literal(trained_role)}",
            opening=f"concat('{TURN}', {_escape_expr('role')}, '{CONTENT}')",
            parts=f"transform(IF(size(parts) > 0, parts, array(NULL)), part -> {visitor.visit('part')})",
        ),
    ).selectExpr("*", f"length(concat_ws('', opening, parts.text, '{END}')) AS chars")
    partition_spec = "PARTITION BY conv_id, record"
    running_window = (
        f"OVER ({partition_spec} ORDER BY turn_no, part_no ROWS UNBOUNDED PRECEDING)"
    )
    parts_df = (
        _assign_records(flattened_df, record_chars)
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_spec} ORDER BY {TURN_SORT_KEY}) AS turn_no",
            "size(parts) AS n_parts",
        )
        .selectExpr("* EXCEPT (parts)", "posexplode(parts) AS (part_no, part)")
        .selectExpr("*", f"count_if(part.type <> 'text') {running_window} AS ordinal")
        .selectExpr(
            "*",
            r"IF(part_no = 0, opening, '\n') AS lead",
            "IF(part.type = 'text', part.text, concat('<|', part.type, '_', ordinal, '|>')) AS body",
            f"IF(part_no = n_parts - 1, '{END}', '') AS tail",
        )
        .selectExpr(
            "*",
            f"sum(length(lead || body || tail)) {running_window} - length(body || tail) AS start",
        )
    )
    span = record(start="start", length="bigint(length(body))")
    attachment = "struct(ordinal, part.type, part.uri, turn, start, part.tokens)"
    return parts_df.groupBy("conv_id", "record").agg(
        *columns(
            n_turns="count_if(part_no = 0)",
            text="array_join(sort_array(collect_list(struct(start, part_no, lead || body || tail AS text))).text, '')",
            loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE trained AND part.text <> ''))",
            attachments=f"sort_array(collect_list({attachment}) FILTER (WHERE part.type <> 'text'))",
            attachment_tokens="sum(part.tokens)",
        )
    )


def unescape(text: str) -> str:
    return re.sub(CONTROL_TOKEN_PATTERN + r"\\", r"\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a record's text into one (role, content) pair per turn."""
    turns = (
        turn.removeprefix(TURN).split(CONTENT)
        for turn in formatted_text.split(END)[:-1]
    )
    return [(unescape(role), unescape(content)) for role, content in turns]


def compute_round_trip_digests(records: DataFrame) -> DataFrame:
    """Compute per-conversation digests (DIGEST_SCHEMA) of formatted records, for validation against the source.

    turns_sha256 hashes each turn as role, newline, content, newline; loss_sha256 hashes the unescaped
    text in the loss spans. A conversation's records are hashed incrementally, one at a time.
    """
    schema = StructType([records.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": conv_id, **_compute_digests(group)}
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    input_df = records.select("conv_id", "record", "text", "loss_spans")
    return (
        input_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "record")
        .mapInArrow(hash_conversations, schema)
    )


def _escape_expr(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), {literal(CONTROL_TOKEN_PATTERN)}, {literal(r'$1\\')})"


def _assign_records(turns: DataFrame, record_chars: int) -> DataFrame:
    """Add `record`: the conversation's character count before the turn, integer-divided by `record_chars`."""
    sizes_df = turns.groupBy(F.xxhash64("conv_id").alias("overlong")).agg(
        F.sum("chars").alias("chars")
    )
    oversized_df = materialize(
        sizes_df.where(f"chars > {record_chars}").select("overlong")
    )
    num_oversized = oversized_df.count()
    if num_oversized == 0:
        return turns.selectExpr("*", "0L AS record")
    if num_oversized <= MAX_BROADCAST_CONVERSATIONS:
        oversized_df = F.broadcast(oversized_df)
    join_condition = F.expr("xxhash64(conv_id) = overlong")
    totals_df = with_running_totals(
        turns.join(oversized_df, join_condition, "left_semi"),
        "conv_id",
        F.expr(TURN_SORT_KEY),
        ["chars"],
    )
    split_df = totals_df.selectExpr(
        *turns.columns, f"(running_chars - chars) DIV {record_chars} AS record"
    )
    return (
        turns.join(oversized_df, join_condition, "left_anti")
        .selectExpr("*", "0L AS record")
        .unionByName(split_df)
    )


def _compute_digests(records: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for row in records:
        counts["formatted_chars"] += len(row["text"])
        for role, content in parse_turns(row["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in row["loss_spans"]:
            loss_text = unescape(
                row["text"][span["start"] : span["start"] + span["length"]]
            )
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
