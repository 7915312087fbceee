"""Streaming readers over stored tables and lake folders."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.commits import hadoop_path, publish, published


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) as a stream of its files.

    The file source needs a folder; a single file is named through a one-file
    glob so its folder is the base path.
    """
    schema = spark.read.parquet(path).schema
    source_path = path
    if os.path.isfile(path):
        source_path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def lake_file_stream(spark: SparkSession, lake_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-lines lake files under `lake_dir` as a stream of objects: object_name, content.

    Each file is read whole (one row per file); object_name is the path below `lake_dir`.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _objects(spark, reader, lake_dir)


def lake_files(spark: SparkSession, lake_dir: str, names: list[str] | None = None) -> DataFrame:
    """Lake files that are under `lake_dir` now, as objects: object_name, content. `names` limits what is read."""
    if names is not None and not names:
        return spark.createDataFrame([], "object_name string, content string")
    return _objects(spark, spark.read, lake_dir, names)


def lake_file_names(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Names of all lake files under `lake_dir`; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lake_dir)
    return files.select(_name_below(spark, lake_dir, "path").alias("object_name"))


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose micro-batch is running: it lasts as long as the stream's checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def lasting_number(spark: SparkSession, folder: str, batch_id: int) -> int:
    """Number of the running micro-batch among those of all streams that ever wrote to `folder`.

    A stream starts at batch 0 again when its checkpoint is replaced; its results must not be taken for those of the old
    one. A batch that is replayed keeps its number.
    """
    batch, marks = f"~{stream_id(spark)}~{batch_id}", published(spark, f"{folder}/_numbers")
    known = [int(mark.split("~")[0]) for mark in marks if mark.endswith(batch)]
    if not known:
        known = [len(marks)]
        publish(spark, f"{folder}/_numbers", f"{len(marks):012d}{batch}")
    return known[0]


def _root(spark: SparkSession, lake_dir: str) -> str:
    fs, path = hadoop_path(spark, lake_dir)
    return fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"


def _name_below(spark: SparkSession, lake_dir: str, path: str) -> Column:
    """Object name: the file's path below the lake folder (scheme and authority removed first)."""
    root = _root(spark, lake_dir)
    local = F.regexp_replace(F.col(path), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.when(local.startswith(root), local.substr(F.lit(len(root) + 1), F.length(local)))


def _objects(spark: SparkSession, reader, lake_dir: str, names: list[str] | None = None) -> DataFrame:
    reader = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    files = reader.load([f"{lake_dir}/{name}" for name in names] if names else lake_dir)
    paths = files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    return paths.select(_name_below(spark, lake_dir, "path").alias("object_name"), "content")
