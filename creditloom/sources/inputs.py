"""Readers for input tables, each stored in the data directory as a `<name>.parquet` file or directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.schemas import INPUT_TYPES, SCHEMAS, TOPICS, Topic


class Events(NamedTuple):
    """One DataFrame per topic, in the order of TOPICS."""

    applications: DataFrame
    repayments: DataFrame
    signals: DataFrame

    @classmethod
    def per_topic(cls, load: Callable[[Topic], DataFrame]) -> "Events":
        return cls(*map(load, TOPICS))

    def with_topics(self) -> list[tuple[DataFrame, Topic]]:
        return list(zip(self, TOPICS, strict=True))

    def map(self, transform: Callable[[DataFrame, Topic], DataFrame]) -> "Events":
        return Events(*(transform(df, topic) for df, topic in self.with_topics()))


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns, regardless of its partition layout."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(input_path(data_dir, name))
        .selectExpr(*INPUT_TYPES[name])
    )


def read_events(spark: SparkSession, data_dir: str) -> Events:
    return Events.per_topic(lambda topic: read_input(spark, data_dir, topic.name))
