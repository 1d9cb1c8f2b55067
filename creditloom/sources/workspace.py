"""Storage layout for all job outputs under a single root directory."""

from pyspark.sql import SparkSession

from creditloom.session import new_scratch_path
from creditloom.sources.inputs import Events
from creditloom.sources.schemas import Topic, to_ddl
from creditloom.sources.table import Table

MONTH_PARTITION_COLUMNS = ("year", "month")
REJECTED_LINES_SCHEMA = "line_id bigint, topic string, reason string, line_text string"


class Workspace:
    """A lender's data lake, warehouse, feature tables, models and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, **options) -> Table:
        return Table(self.spark, self.path(name), **options)

    def lake(self, topic: Topic) -> Table:
        """Return the lake table for a topic's events. `line_id` is null for bulk-loaded events."""
        schema = to_ddl(
            {"line_id": "bigint", **topic.types, "year": "string", "month": "string"}
        )
        return self.table(
            f"lake/{topic.name}",
            partition_by=MONTH_PARTITION_COLUMNS,
            empty_schema=schema,
            counted=True,
        )

    def lake_events(self) -> Events:
        return Events.per_topic(lambda topic: self.lake(topic).read())

    def rejected_lines(self, topic: Topic) -> Table:
        return self.table(
            f"quarantine/lines/{topic.name}",
            empty_schema=REJECTED_LINES_SCHEMA,
            counted=True,
        )

    def rejected_events(self, topic: Topic) -> Table:
        return self.table(f"quarantine/events/{topic.name}")

    def mart(self) -> Table:
        return self.table("warehouse/mart_portfolio", key="customer_id")

    def features(self, name: str) -> Table:
        return self.table(f"features/{name}")
