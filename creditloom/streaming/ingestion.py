"""Exactly-once ingestion of topics into the lake, from a stream of lines or from append-only files."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row

from creditloom.functions import literal, one_of
from creditloom.lake.loading import land_lines
from creditloom.lake.profile import table_stats
from creditloom.session import cached, run_in_parallel
from creditloom.sources.files import JsonDocumentStore, get_file_sizes, is_directory
from creditloom.sources.inputs import input_path
from creditloom.sources.schemas import TOPICS, Topic
from creditloom.sources.streams import MAX_BATCH_BYTES, stream_input
from creditloom.sources.table import BatchId
from creditloom.sources.tails import FileSplit, read_lines, trim_to_complete_lines
from creditloom.sources.workspace import Workspace
from creditloom.streaming.runner import run_stream

log = logging.getLogger(__name__)

FILE_READER_ID = "topic-files"

# A callable that ingests the unprocessed lines of the given topics into a workspace.
LineSource = Callable[[Workspace, Sequence[Topic]], object]


def make_table_line_source(data_dir: str) -> LineSource:
    """Return a source that incrementally ingests the `topic_lines` table in `data_dir`."""

    def ingest_topics(workspace: Workspace, topics: Sequence[Topic]) -> None:
        partition_dirs = (
            f"{input_path(data_dir, 'topic_lines')}/topic={topic.name}"
            for topic in topics
        )
        partitioned_by_topic = any(
            is_directory(workspace.spark, path) for path in partition_dirs
        )
        ingest_lines(
            workspace,
            stream_input(workspace.spark, data_dir, "topic_lines"),
            topics,
            partitioned_by_topic,
        )

    return ingest_topics


def topic_files(folder: str) -> LineSource:
    """Return a source that incrementally ingests the `<topic>*.jsonl` files in `folder`."""

    def ingest_topics(workspace: Workspace, topics: Sequence[Topic]) -> None:
        run_in_parallel(
            workspace.spark,
            (partial(follow_files, workspace, folder, topic) for topic in topics),
        )

    return ingest_topics


def ingest(
    workspace: Workspace, source: LineSource, topics: Sequence[Topic] = TOPICS
) -> dict[str, Row]:
    """Ingest all new lines and return the `table_stats` row for each topic."""
    source(workspace, topics)
    stats = {row.topic: row for row in table_stats(workspace, topics).collect()}
    for row in stats.values():
        if row.row_count + row.rejected_lines == 0:
            log.warning("topic %s is missing or empty", row.topic)
        else:
            log.info("lake table %s", row.asDict())
    return stats


def ingest_lines(
    workspace: Workspace,
    lines: DataFrame,
    topics: Sequence[Topic] = TOPICS,
    partitioned_by_topic: bool = False,
    every: str | None = None,
) -> None:
    """Ingest a stream of (line_id, topic, delivery_date, line_text) rows, reading each new line once.

    By default, one stream writes all three lake tables. If the source is partitioned by topic, or only some
    topics are requested, each topic gets its own stream with the filter pushed down to the scan. A workspace
    keeps the mode it started with, because the two modes use different checkpoints.
    """
    spark = workspace.spark
    shared_checkpoint = workspace.path("lake/_stream")
    topic_checkpoints = {
        topic: f"{workspace.lake(topic).path}/_stream" for topic in TOPICS
    }
    per_topic = (
        partitioned_by_topic
        or len(topics) < len(TOPICS)
        or any(is_directory(spark, path) for path in topic_checkpoints.values())
    )
    streams = (
        {topic_checkpoints[topic]: [topic] for topic in topics}
        if per_topic and not is_directory(spark, shared_checkpoint)
        else {shared_checkpoint: TOPICS}
    )

    def run_ingestion(checkpoint_dir: str, stream_topics: Sequence[Topic]) -> None:
        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            write_first, *remaining_writes = (
                partial(land_lines, workspace, topic, batch_df, batch_id)
                for topic in stream_topics
            )
            with cached(batch_df) if remaining_writes else nullcontext():
                # Write one topic first to populate the cache; otherwise each parallel write would scan the files.
                write_first()
                run_in_parallel(spark, remaining_writes)

        run_stream(
            lines.filter(one_of("topic", (topic.name for topic in stream_topics))),
            checkpoint_dir,
            write_batch,
            every=every,
        )

    run_in_parallel(
        spark,
        (
            partial(run_ingestion, checkpoint_dir, stream_topics)
            for checkpoint_dir, stream_topics in streams.items()
        ),
    )


def follow_files(workspace: Workspace, folder: str, topic: Topic) -> list[FileSplit]:
    """Ingest the complete lines appended to `<topic>*.jsonl` since the last run and return their file splits.

    Each batch's end offsets go to a write-ahead log before it is ingested, so an interrupted run replays the
    same batch. Files must be append-only; a truncated file raises ValueError.
    """
    spark = workspace.spark
    tables = (workspace.lake(topic), workspace.rejected_lines(topic))
    offset_log = JsonDocumentStore(spark, f"{tables[0].path}/_files")
    file_sizes = get_file_sizes(spark, f"{folder}/{topic.name}*.jsonl")
    if not any(file_sizes.values()):
        log.warning("no file of topic %s in %s holds anything", topic.name, folder)

    last_committed = min(
        table.commit().batches.get(FILE_READER_ID, -1) for table in tables
    )
    offsets = offset_log.read(str(last_committed)) if last_committed >= 0 else {}
    ingested_splits: list[FileSplit] = []
    for batch_number in count(last_committed + 1):
        if not offset_log.exists(str(batch_number)):
            end_offsets = _get_next_offsets(offsets, file_sizes)
            if end_offsets == offsets:
                break
            offset_log.create(str(batch_number), end_offsets)
        end_offsets = offset_log.read(str(batch_number))
        splits = [
            FileSplit(file, offsets.get(file, 0), end)
            for file, end in end_offsets.items()
            if end > offsets.get(file, 0)
        ]
        metadata_exprs = (
            f"{literal(topic.name)} AS topic",
            "current_date() AS delivery_date",
        )
        land_lines(
            workspace,
            topic,
            read_lines(spark, splits).selectExpr("*", *metadata_exprs),
            BatchId(FILE_READER_ID, batch_number),
        )
        offsets = end_offsets
        ingested_splits += splits
    return ingested_splits


def _get_next_offsets(
    offsets: dict[str, int], file_sizes: dict[str, int]
) -> dict[str, int]:
    end_offsets = dict(offsets)
    remaining_bytes = MAX_BATCH_BYTES
    for file, size in file_sizes.items():
        start = offsets.get(file, 0)
        if size < start:
            raise ValueError(
                f"{file} has {size} bytes, but {start} of it have been read"
            )
        if (
            size > start
            and (
                end := trim_to_complete_lines(
                    FileSplit(file, start, min(size, start + remaining_bytes))
                ).end
            )
            > start
        ):
            end_offsets[file] = end
            remaining_bytes -= end - start
    return end_offsets
