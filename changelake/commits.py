"""Marking finished writes, so that readers never see half of one.

A writer first puts its rows in folders of its own, named by an attempt, and
publishes the attempt last by creating one empty file. A job that dies before that
leaves nothing visible and can simply run again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system of `path` and the path in it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def publish(spark: SparkSession, folder: str, attempt: str) -> None:
    """Make `attempt` visible: one empty file in `folder`, created in a single step."""
    fs, marker = hadoop_path(spark, f"{folder}/{attempt}")
    fs.create(marker).close()


def published(spark: SparkSession, folder: str) -> list[str]:
    """The published attempts in `folder`, sorted."""
    fs, path = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
