"""File listing and JSON storage on any file system configured for Spark: local, HDFS or an object store."""

import json
import uuid

from pyspark.sql import SparkSession


def is_directory(spark: SparkSession, path: str) -> bool:
    return _get_file_system(spark, path).isDirectory(_to_hadoop_path(spark, path))


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, keyed by URI."""
    statuses = (
        _get_file_system(spark, pattern).globStatus(_to_hadoop_path(spark, pattern))
        or []
    )
    return {
        status.getPath().toUri().toASCIIString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    return (
        _get_file_system(spark, path)
        .getContentSummary(_to_hadoop_path(spark, path))
        .getLength()
    )


class JsonDocumentStore:
    """A directory of write-once JSON documents."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory
        self._files = _get_file_system(spark, directory)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def read(self, name: str) -> dict:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, name: str, document: dict) -> None:
        """Write to a hidden temporary file and then rename it, so readers never see a partial document."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"{self._path(name).toString()} was written by another job"
            )

    def _path(self, name: str):
        return _to_hadoop_path(self._spark, f"{self._folder}/{name}.json")


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str):
    return _to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
