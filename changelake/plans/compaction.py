"""Merging the lake's many small files into one per table and day.

The writer flushes every few seconds, so a day leaves thousands of files of a few lines.
Merged files take the place of their sources, in the lake and in the ledger, in one step:
before it readers see the old files only, after it the merged ones only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.text import strip_ws
from changelake.plans.warehouse import Warehouse, new_load_id, replacement_name
from changelake.sources.lake import BROKEN_LINES, VALUE_BREAK, content_lines, object_day, shop_objects
from changelake.sources.tables import read_table
from changelake.workspace import new_work_dir

# A group with more text than this is merged into several files, which keep the order of its lines.
MAX_FILE_BYTES = 128 << 20
GROUP = ["table_name", "dt", "loaded"]
MERGE_TS = dt.datetime(2026, 4, 16, 0, 0, 0)


def compact_lake(wh: Warehouse, objects: DataFrame, now: dt.datetime, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Merge the shop tables' files that share a table, a day and whether they were loaded.

    Blank lines go; all others stay, in the order of file name and line. Merged files are named after
    their first source, so they sort where it did. Run it between loads: if one commits
    meanwhile, nothing is changed and a RuntimeError is raised.

    Returns table_name, dt, loaded, files_merged, line_count and text_bytes (without line
    breaks) for each group with any line.
    """
    spark, load_id, loads = wh.spark, new_load_id(now), wh.committed_ids()
    lines = F.filter(F.transform(content_lines(), strip_ws), lambda line: line != "")
    sources = shop_objects(wh.lake(objects)).withColumns({"dt": object_day(), "lines": lines})
    broken = F.col("object_name").endswith(BROKEN_LINES)

    # Which files go together is decided on one narrow row per file; the texts are read again for the merge.
    ledger = wh.ledger().groupBy("object_name").agg(F.max("loaded_at").alias("loaded_at"))
    sizes = sources.select(
        "object_name", "table_name", "dt", "uploaded_at", broken.alias("broken"), F.size("lines").alias("lines"),
        F.octet_length(F.array_join("lines", "")).alias("bytes"),
    ).join(ledger, "object_name", "left").withColumn("loaded", F.col("loaded_at").isNotNull())
    so_far = Window.partitionBy(*GROUP, "broken").orderBy("object_name").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("bytes").over(so_far), F.lit(0)) / max_file_bytes)
    plan_dir = new_work_dir(spark, "compaction")
    sizes.withColumn("part", part).write.mode("overwrite").parquet(plan_dir)
    plan = spark.read.parquet(plan_dir)

    texts = sources.where(F.size("lines") > 0).select("object_name", "lines")
    placed = texts.join(plan.select("object_name", *GROUP, "part", "broken", "uploaded_at"), "object_name")
    merged = placed.groupBy(*GROUP, "part", "broken").agg(
        F.array_sort(F.collect_list(F.struct("object_name", "lines"))).alias("files"),
        F.max("uploaded_at").alias("uploaded_at"),
    )
    values = F.flatten("files.lines")
    name = replacement_name(F.col("files")[0]["object_name"], load_id)
    content = F.when(F.col("broken"), F.array_join(values, VALUE_BREAK)).otherwise(F.array_join(values, "\n"))
    files = merged.select(name.alias("object_name"), content.alias("content"), "uploaded_at")
    staged = wh.stage_lake_files(files.withColumn("size_bytes", F.octet_length("content").cast("bigint")), load_id)

    firsts = plan.where("loaded and lines > 0").groupBy(*GROUP, "part", "broken").agg(
        F.min("object_name").alias("first"), F.max("loaded_at").alias("loaded_at")
    )
    loaded = firsts.select(replacement_name(F.col("first"), load_id).alias("object_name"), "loaded_at")
    if wh.committed_ids() != loads:
        raise RuntimeError("a load finished while the lake was merged; merge again")
    wh.swap_lake_files(plan, loaded.join(staged.select("object_name"), "object_name", "left_semi"), load_id)
    groups = plan.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("files_merged"), F.sum("lines").alias("line_count"), F.sum("bytes").alias("text_bytes")
    )
    return groups.where("line_count > 0")


def lake_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the stored lake files; returns one row per table, day and loaded or pending lines."""
    wh = Warehouse(spark, new_work_dir(spark, "compacted"))
    wh.seed_ledger(read_table(spark, base_dir, "ingest_ledger"))
    return compact_lake(wh, read_table(spark, base_dir, "lake_objects"), MERGE_TS)
