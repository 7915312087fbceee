"""Live state of a keyed table kept current from the broker stream.

The newest change per key is a streaming aggregation: ``max`` of
``struct(ts_ms, offset, deleted, row)`` per key, held in the stream's state
store. A null ts_ms ranks below every value, a later offset breaks ties (a
key always lives in one broker partition), and a late, older change never
replaces a newer one. Deletes stay in the state as markers, so a late update
older than a delete cannot bring the key back. The result does not depend on
how the stream is split into batches.

Each batch's changed keys are written to a new folder ``<out>/batch=<id>``
(update mode), never overwriting anything readers may be reading; a replayed
batch whose folder is complete is skipped. ``compact`` folds the batches into
a snapshot folder so reads stay short as batches pile up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.decode import broker_candidates, parse_candidates
from changelake.operators.rawlog import typed_row
from changelake.specs import TableSpec
from changelake.streaming.sources import lasting_number


def newest_changes(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Streaming aggregation: per key, the winning change so far (deletes included)."""
    # Redelivered copies are identical, so they need no cross-batch dedup state here.
    records = parse_candidates(broker_candidates(messages, dedupe=False, tables=(spec.name,)), (spec,)).where("is_record")
    ranked = F.struct(
        F.col("ts_ms").alias("ts_ms"),
        F.col("offset").alias("offset"),
        F.col("is_deleted").alias("deleted"),
        F.struct(*typed_row(spec)).alias("row"),
    )
    return records.groupBy(F.col("row_key").alias(spec.key)).agg(F.max(ranked).alias("winner"))


def write_changed(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one batch's changed keys to `<out_dir>/batch=<id>` exactly once.

    The batch is written to a new attempt folder and renamed into place; a
    replayed batch finds its folder in place and stops.
    """
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/batch={batch_id:012d}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    attempt = f"{out_dir}/_attempts/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    batch.write.parquet(attempt)
    fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), final)


def start_latest_state(messages: DataFrame, spec: TableSpec, out_dir: str, checkpoint: str,
                       trigger: dict | None = None):
    """Start keeping `spec`'s live state from a stream of Kafka-shaped messages."""
    return (
        newest_changes(messages, spec)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_changed(df, lasting_number(df.sparkSession, out_dir, bid), out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def _batches(spark: SparkSession, out_dir: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "="))


def winners(spark: SparkSession, out_dir: str, spec: TableSpec) -> DataFrame:
    """Per key the newest winner (delete markers included): from the latest compacted snapshot
    plus the batches written after it."""
    snapshots = _batches(spark, out_dir, "snapshot")
    newest_snapshot = snapshots[-1] if snapshots else -1
    later = [b for b in _batches(spark, out_dir, "batch") if b > newest_snapshot]
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{out_dir}/snapshot={newest_snapshot:012d}")
                     .select(spec.key, "winner", F.lit(newest_snapshot).cast("long").alias("batch")))
    for b in later:
        parts.append(spark.read.parquet(f"{out_dir}/batch={b:012d}")
                     .select(spec.key, "winner", F.lit(b).cast("long").alias("batch")))
    if not parts:
        raise FileNotFoundError(f"no state under {out_dir}")
    changed = parts[0]
    for p in parts[1:]:
        changed = changed.unionByName(p)
    w = Window.partitionBy(spec.key).orderBy(F.desc("winner"), F.desc("batch"))
    return changed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(spec.key, "winner", "batch")


def current_state(spark: SparkSession, out_dir: str, spec: TableSpec) -> DataFrame:
    """The live table: per key the winner from the newest batch that changed it, deletes removed."""
    return winners(spark, out_dir, spec).where(~F.col("winner.deleted")).select("winner.row.*")


def compact(spark: SparkSession, out_dir: str, spec: TableSpec) -> int | None:
    """Fold every written batch into one new snapshot folder (`snapshot=<last batch>`).

    Readers then read the snapshot plus later batches only. Nothing is deleted:
    the folded batch folders stay until an operator removes them. Returns the
    snapshot's batch id, or None when there is nothing to fold.
    """
    batches = _batches(spark, out_dir, "batch")
    snapshots = _batches(spark, out_dir, "snapshot")
    if not batches or (snapshots and snapshots[-1] >= batches[-1]):
        return None
    upto = batches[-1]
    state = winners(spark, out_dir, spec).where(F.col("batch") <= upto).select(spec.key, "winner")
    attempt = f"{out_dir}/_attempts/snapshot-{upto:012d}-{uuid.uuid4().hex[:8]}"
    state.write.parquet(attempt)
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshot={upto:012d}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(final):
        fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), final)
    return upto
