"""Landing broker messages in the lake as JSON-lines files, as a restartable stream.

Messages whose topic matches ``^shop\\.`` and that carry a value are written as
their UTF-8 text, one line each, under ``<lake>/raw/<table>/dt=<flush date>/``,
where the scheduled load looks for them. Each micro-batch is one flush.

The lake itself knows which messages it holds: with every flush it keeps the landed
offsets of each topic partition as ranges without gaps. A message inside them is not landed
again, whether the broker delivered it twice, a batch is replayed, or the stream starts over with a
new checkpoint. The list grows with the gaps between offsets, not with the messages.

A flush is first written to a folder of its own, with the offsets held after it. One empty
file then makes it count, and its files are moved into place. A flush that died before that
file never happened; one that died after it is moved by the next flush.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.commits import hadoop_path, publish, published
from changelake.sources.broker import SHOP_TOPIC_PATTERN
from changelake.sources.lake import BROKEN_LINES, VALUE_BREAK

FLUSH_INTERVAL = "10 seconds"
# Offsets of a topic partition that lie in one file and are compared with the landed ones in one task.
BLOCK = 100_000
SOURCE = ["topic", "partition"]
RANGES = "topic string, partition int, first bigint, last bigint"


def utc_date(ts):
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _block(offset: Column | str) -> Column:
    return F.floor((F.col(offset) if isinstance(offset, str) else offset) / BLOCK)


def not_landed(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """One row for each message whose offset is in no range of `landed` (topic, partition, first, last)."""
    routed = messages.withColumn("block", _block("offset"))
    spans = routed.groupBy(*SOURCE).agg(F.min("block").alias("low"), F.max("block").alias("high"))
    # Ranges are cut to the blocks that these messages fill, and sorted in between them.
    low, high = F.greatest("low", _block("first")), F.least("high", _block("last"))
    ranges = landed.join(spans, SOURCE).where(low <= high).select(
        *SOURCE, F.explode(F.sequence(low, high)).alias("block"), "first", F.col("last").alias("held")
    )
    starts = ranges.select(*SOURCE, "block", F.greatest("first", F.col("block") * BLOCK).alias("offset"), "held")
    order = Window.partitionBy(*SOURCE, "block").orderBy("offset", F.desc_nulls_last("held"))
    held = F.max("held").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = routed.unionByName(starts, allowMissingColumns=True)
    marked = both.withColumns({"held_to": held, "before": F.lag("offset").over(order)})
    new = F.col("held").isNull() & F.coalesce(F.col("offset") > F.col("held_to"), F.lit(True))
    return marked.where(new & ~F.col("before").eqNullSafe(F.col("offset"))).select(*messages.columns, "block")


def with_offsets(landed: DataFrame, new: DataFrame) -> DataFrame:
    """The ranges of `landed` and the offsets of `new` messages together, as few ranges as possible."""
    in_row = F.col("offset") - F.row_number().over(Window.partitionBy(*SOURCE, "block").orderBy("offset"))
    runs = new.select(*SOURCE, "block", "offset", in_row.alias("run")).groupBy(*SOURCE, "block", "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    order = Window.partitionBy(*SOURCE).orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = landed.unionByName(runs.select(*landed.columns)).withColumn("gap", F.coalesce(F.col("first") > reached + 1, F.lit(True)))
    numbered = ranges.withColumn("range", F.sum(F.col("gap").cast("int")).over(order))
    joined = numbered.groupBy(*SOURCE, "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.select(*landed.columns)


def landed_offsets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The offsets that the lake holds, as ranges: topic, partition, first, last."""
    marks = published(spark, f"{lake_dir}/_landed")
    if not marks:
        return spark.createDataFrame([], RANGES)
    return spark.read.schema(RANGES).parquet(f"{lake_dir}/_landing/{marks[-1].split('~')[-1]}/offsets")


def land_batch(batch: DataFrame, lake_dir: str) -> None:
    """Land the messages of one micro-batch that the lake does not hold yet."""
    spark = batch.sparkSession
    finish_landing(spark, lake_dir)
    marks, landed = published(spark, f"{lake_dir}/_landed"), landed_offsets(spark, lake_dir)
    routed = batch.where(F.col("topic").rlike(SHOP_TOPIC_PATTERN) & F.col("value").isNotNull()).select(
        *SOURCE, "offset", F.col("value").cast("string").alias("value"), "timestamp"
    )
    new = not_landed(routed, landed).withColumn("table_name", F.substring_index("topic", ".", -1)).persist()
    try:
        day = new.agg(F.max(utc_date(F.col("timestamp"))).alias("day")).first()["day"]
        if day is None:
            return
        attempt = uuid.uuid4().hex
        folder = f"{lake_dir}/_landing/{attempt}"
        broken = F.contains("value", F.lit("\n"))
        for name, rows, line_end in (("lines", new.where(~broken), "\n"), ("values", new.where(broken), VALUE_BREAK)):
            place = ["table_name", "partition", "block"]
            ordered = rows.sortWithinPartitions(*place, "offset").select("value", *place)
            ordered.write.partitionBy(*place).option("lineSep", line_end).text(f"{folder}/{name}")
        with_offsets(landed, new).write.parquet(f"{folder}/offsets")
        publish(spark, f"{lake_dir}/_landed", f"{len(marks):012d}~{day}~{attempt}")
    finally:
        new.unpersist()
    finish_landing(spark, lake_dir)


def finish_landing(spark: SparkSession, lake_dir: str) -> None:
    """Move what is left of the last flush into place. Its files are named so that they sort as they arrived."""
    marks = published(spark, f"{lake_dir}/_landed")
    if not marks:
        return
    flush, day, attempt = marks[-1].split("~")
    for name, ending in (("lines", ".jsonl"), ("values", BROKEN_LINES)):
        fs, root = hadoop_path(spark, f"{lake_dir}/_landing/{attempt}/{name}")
        files = fs.listFiles(root, True)
        while files.hasNext():
            path = files.next().getPath()
            if not path.getName().startswith("part-"):
                continue
            block, partition, table = (p.getName().split("=", 1)[1] for p in _parents(path, 3))
            _, folder = hadoop_path(spark, f"{lake_dir}/raw/{table}/dt={day}")
            fs.mkdirs(folder)
            target = f"b{flush}-{int(partition):06d}-{int(block):012d}{ending}"
            if not fs.rename(path, hadoop_path(spark, f"{folder.toString()}/{target}")[1]):
                raise OSError(f"could not move {path.toString()}")


def _parents(path, count: int) -> list:
    found = []
    for _ in range(count):
        path = path.getParent()
        found.append(path)
    return found


def start_landing(messages: DataFrame, lake_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the landing stream over Kafka-shaped `messages` (a streaming DataFrame). Only one may write to a lake."""
    return (
        messages.writeStream.foreachBatch(lambda df, _: land_batch(df, lake_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": FLUSH_INTERVAL}))
        .start()
    )


def stop_landing(query) -> None:
    """Shut the landing stream down after flushing everything that has arrived."""
    query.processAllAvailable()
    query.stop()


def landed_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every landed value: table_name, dt, line (the whole value, with its own line breaks if it has any)."""
    fs, raw = hadoop_path(spark, f"{lake_dir}/raw")
    if not fs.exists(raw):
        return spark.createDataFrame([], "table_name string, dt date, line string")
    place = lambda part: F.regexp_extract("_metadata.file_path", r"/raw/([^/]+)/dt=([^/]+)/[^/]*$", part)

    def read(ending: str, line_end: str) -> DataFrame:
        options = {"lineSep": line_end, "recursiveFileLookup": "true", "pathGlobFilter": f"*{ending}"}
        files = spark.read.options(**options).text(f"{lake_dir}/raw")
        return files.select(place(1).alias("table_name"), place(2).cast("date").alias("dt"), F.col("value").alias("line"))

    return read(".jsonl", "\n").unionByName(read(BROKEN_LINES, VALUE_BREAK))
