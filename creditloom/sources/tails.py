"""Tail text files for appended lines, which Spark's file stream source misses because it reads each file once.

Tasks read byte ranges through Arrow's file systems: a mount shared by all executors, HDFS, S3 or GCS.
"""

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from creditloom.session import create_small_df

TASK_BYTES = 32 * 2**20
BUFFER_BYTES = 2**20


class FileSplit(NamedTuple):
    """The lines of `file` whose starting byte offset is in the range [`start`, `end`)."""

    file: str
    start: int
    end: int


def trim_to_complete_lines(span: FileSplit) -> FileSplit:
    """Trim `span` to end after its last line feed, excluding any partially written line."""
    with _open_input_file(span.file) as file:
        for end in range(span.end, span.start, -BUFFER_BYTES):
            start = max(end - BUFFER_BYTES, span.start)
            if length := file.read_at(end - start, start).rfind(b"\n") + 1:
                return span._replace(end=start + length)
    return span._replace(end=span.start)


def read_lines(spark: SparkSession, spans: Sequence[FileSplit]) -> DataFrame:
    """Read `spans` as `line_id` (byte offset in the file) and `line_text`. Only a line feed ends a line."""
    splits = [
        (file, offset, min(offset + TASK_BYTES, end))
        for file, start, end in spans
        for offset in range(start, end, TASK_BYTES)
    ]
    task_count = sum(end - start for _, start, end in spans) // TASK_BYTES + 1
    splits_df = create_small_df(
        spark, splits, "file string, start bigint, end bigint"
    ).repartition(task_count)
    lines = splits_df.mapInArrow(_read_splits, "line_id bigint, line binary")
    return lines.selectExpr("line_id", "make_valid_utf8(string(line)) AS line_text")


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (FileSplit(**row) for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(_open_input_file(split.file), BUFFER_BYTES) as file:
            offset, line_offsets, lines = 0, [], []
            if split.start:
                offset = file.seek(split.start - 1) + len(file.readline())
            while offset < split.end:
                line = file.readline()
                if not line.endswith(b"\n"):
                    raise EOFError(f"{split.file} has been cut short")
                line_offsets.append(offset)
                lines.append(line[:-1])
                offset += len(line)
        yield pa.record_batch(
            {
                "line_id": pa.array(line_offsets, pa.int64()),
                "line": pa.array(lines, pa.binary()),
            }
        )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.open_input_file(path)
