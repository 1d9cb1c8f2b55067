"""Parquet tables with atomic, idempotent and versioned writes.

Every write is an ordinary Spark write to a new `load=...` directory. It becomes visible once a small commit
file references it, so readers never see a partial write and a failed write needs no cleanup. Nothing is
overwritten or deleted, which keeps earlier versions readable. A table supports one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.session import create_small_df
from creditloom.sources.files import JsonDocumentStore, get_directory_size

# Pending upserts are merged into one once there are MAX_PENDING_UPSERTS of them. The whole table is
# compacted only if they also exceed MAX_PENDING_SHARE of the base rows.
MAX_PENDING_UPSERTS = 16
MAX_PENDING_SHARE = 0.25


class BatchId(NamedTuple):
    """Idempotency key used to skip a write replayed after a restart. Numbers must increase per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: data directories, schema, last batch per writer and row count if known."""

    version: int = -1
    loads: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    note: str = ""
    row_count: int | None = None

    def holds(self, batch: BatchId) -> bool:
        return self.batches.get(batch.writer, -1) >= batch.number


class Table:
    """A versioned table. `key` enables upserts; `empty_schema` allows reads before the first write.

    A `counted` table records its row count on write, so `count` can avoid a scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        empty_schema: str | None = None,
        counted: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.key = key
        self.empty_schema = empty_schema
        self.counted = counted
        self._commits = JsonDocumentStore(spark, f"{path}/_commits")

    @property
    def version(self) -> int:
        """The latest version, starting at 0, or -1 before the first write.

        Versions are contiguous, so an exponential search finds it in a few probes even for a long history.
        """
        upper_bound = 0
        while self._commits.exists(str(upper_bound)):
            upper_bound = 2 * upper_bound + 1
        return (
            bisect_left(
                range(upper_bound),
                True,
                key=lambda version: not self._commits.exists(str(version)),
            )
            - 1
        )

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata for `version`, by default the latest."""
        if version is None:
            version = self.version
        elif not self._commits.exists(str(version)):
            raise LookupError(f"{self.path} has no version {version}")
        return Commit(**self._commits.read(str(version))) if version >= 0 else Commit()

    def history(self) -> Iterator[Commit]:
        """Iterate lazily over all commits, oldest first."""
        return map(self.commit, range(self.version + 1))

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self.commit().holds(batch)

    def count(self) -> int:
        """Return the row count of the latest version, from commit metadata if available."""
        row_count = self.commit().row_count
        return self.read().count() if row_count is None else row_count

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, by default the latest."""
        return self.read_versioned(version).drop("table_version")

    def read_versioned(self, version: int | None = None) -> DataFrame:
        """Like `read`, with the `table_version` that wrote each row."""
        commit = self.commit(version)
        if commit.schema is None:
            if self.empty_schema is None:
                raise LookupError(f"{self.path} has not been written yet")
            return create_small_df(
                self.spark, [], f"{self.empty_schema}, table_version int"
            )
        base = self._scan(commit, commit.loads)
        if not commit.upserts:
            return base
        if self._bytes(commit.upserts) > MAX_PENDING_SHARE * self._bytes(commit.loads):
            return self._overlaid(base, self._scan(commit, commit.upserts))
        changed_keys = self._scan(commit, commit.upserts).selectExpr(
            f"{self.key} AS _changed"
        )
        unchanged = base.join(
            changed_keys, F.expr(f"{self.key} <=> _changed"), "left_anti"
        )
        return unchanged.unionByName(self._upserted(commit))

    def replace(
        self, df: DataFrame, batch: BatchId | None = None, note: str = ""
    ) -> "Table":
        """Replace the table's contents with `df`."""
        return self._write("replace", df, batch, note)

    def append(
        self, df: DataFrame, batch: BatchId | None = None, note: str = ""
    ) -> "Table":
        """Append `df`, which must match the table's schema."""
        return self._write("append", df, batch, note)

    def upsert(
        self, df: DataFrame, batch: BatchId | None = None, note: str = ""
    ) -> "Table":
        """Insert or update rows by key. Keys in `df` must be unique.

        Apart from periodic compaction only `df` is written, so the cost scales with the change, not the table.
        """
        if self.key is None:
            raise ValueError(f"{self.path} has no key to upsert by")
        self._write("upsert", df, batch, note)
        commit = self.commit()
        if len(commit.upserts) < MAX_PENDING_UPSERTS:
            return self
        if (
            self._scan(commit, commit.upserts).count()
            > MAX_PENDING_SHARE * self._scan(commit, commit.loads).count()
        ):
            return self.compact()
        return self._write(
            "merge",
            self._upserted(commit).drop("table_version"),
            None,
            "merged upserts",
        )

    def compact(self) -> "Table":
        """Rewrite the current rows as a single load to consolidate small appends and upserts."""
        return self.replace(self.read(), note="compaction")

    def _scan(self, commit: Commit, load_dirs: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        read_schema = StructType(schema.fields[:]).add("load", "string")
        source = self.spark.read.schema(read_schema).option("basePath", self.path)
        source = source.parquet(*(f"{self.path}/{load_dir}" for load_dir in load_dirs))
        return source.selectExpr(
            *schema.names, "int(substring_index(load, '-', 1)) AS table_version"
        )

    def _bytes(self, load_dirs: list[str]) -> int:
        return sum(
            get_directory_size(self.spark, f"{self.path}/{load_dir}")
            for load_dir in load_dirs
        )

    def _overlaid(self, base: DataFrame, upserts: DataFrame) -> DataFrame:
        """Return each key's latest upsert, falling back to its `base` rows, with one scan and shuffle of both.

        This suits upserts that are a large fraction of the table. For small ones, a join can avoid shuffling `base`.
        """
        combined = base.selectExpr("*", "-1 AS _turn").unionByName(
            upserts.selectExpr("*", "table_version AS _turn")
        )
        is_latest = f"_turn = max(_turn) OVER (PARTITION BY {self.key}) AS _is_latest"
        return (
            combined.selectExpr(*base.columns, is_latest)
            .filter("_is_latest")
            .drop("_is_latest")
        )

    def _upserted(self, commit: Commit) -> DataFrame:
        """Return the latest row for each upserted key."""
        df = self._scan(commit, commit.upserts)
        recency_rank = f"row_number() OVER (PARTITION BY {self.key} ORDER BY table_version DESC) AS _age"
        return (
            df.selectExpr("*", recency_rank).filter("_age = 1").drop("_age")
            if len(commit.upserts) > 1
            else df
        )

    def _write(
        self, mode: str, df: DataFrame, batch: BatchId | None, note: str
    ) -> "Table":
        last_commit = self.commit()
        if batch and last_commit.holds(batch):
            return self
        version = last_commit.version + 1
        load_dir = f"load={version}-{uuid.uuid4().hex}"
        if mode == "replace" or last_commit.schema is None:
            loads = [load_dir]
            upserts = []
            schema = df.schema.jsonValue()
            retained_count = 0
        else:
            self._require_columns(df, StructType.fromJson(last_commit.schema))
            loads, upserts = {
                "append": ([*last_commit.loads, load_dir], last_commit.upserts),
                "upsert": (last_commit.loads, [*last_commit.upserts, load_dir]),
                "merge": (last_commit.loads, [load_dir]),
            }[mode]
            # An upsert replaces an unknown number of rows, so only appends carry the row count forward.
            schema = last_commit.schema
            retained_count = last_commit.row_count if mode == "append" else None
        if self.partition_by:
            # Rebalance to write each small partition as one file while splitting skewed ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        observation = (
            Observation() if self.counted and retained_count is not None else None
        )
        if observation:
            # Observe after the shuffle, in the write stage, where a retried task is counted only once.
            df = df.observe(observation, F.count("*").alias("rows"))
        df.write.partitionBy(self.partition_by).parquet(f"{self.path}/{load_dir}")
        row_count = retained_count + observation.get["rows"] if observation else None
        batches = last_commit.batches | ({batch.writer: batch.number} if batch else {})
        self._commits.create(
            str(version),
            asdict(Commit(version, loads, upserts, batches, schema, note, row_count)),
        )
        return self

    def _require_columns(self, df: DataFrame, schema: StructType) -> None:
        expected = {column.name: column.dataType.simpleString() for column in schema}
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.path} has the columns {expected}, not {dict(df.dtypes)}"
            )
