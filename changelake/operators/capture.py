"""Producing change events from tables: snapshot reads, snapshot diffs, and applying a diff."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.time import ts_to_micros
from changelake.specs import TableSpec


def wire_row(spec: TableSpec, prefix: str = "") -> "F.Column":
    """A row as the connector writes it: timestamps as epoch microseconds, other values as they are."""
    fields = []
    for f in spec.schema.fields:
        c = F.col(prefix + f.name)
        fields.append((ts_to_micros(c) if isinstance(f.dataType, T.TimestampNTZType) else c).alias(f.name))
    return F.struct(*fields)


def cdc_snapshot(table: DataFrame, spec: TableSpec, snapshot_ms: int) -> DataFrame:
    """One snapshot-read event (op 'r') per row: topic, <key>, op, ts_ms, value (JSON envelope)."""
    envelope = F.struct(
        F.lit(None).cast(spec.wire_schema).alias("before"),
        wire_row(spec).alias("after"),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"),
    )
    return table.select(
        F.lit(spec.topic).alias("topic"),
        F.col(spec.key),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def capture_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert, update and delete events that turn `old` into `new`, with full row images.

    A full outer join on the key compares every column null-safely. Columns:
    <key>, op ('c', 'u', 'd'), before, after (row structs, null where absent).
    """
    cols = spec.columns
    o = old.select(F.lit(True).alias("_in_old"), F.struct(*cols).alias("before"), F.col(spec.key).alias("_k"))
    n = new.select(F.lit(True).alias("_in_new"), F.struct(*cols).alias("after"), F.col(spec.key).alias("_k"))
    joined = o.join(n, "_k", "full")
    same = reduce(
        lambda a, b: a & b, [F.col("before").getField(c).eqNullSafe(F.col("after").getField(c)) for c in cols]
    )
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    return joined.select(F.col("_k").alias(spec.key), op.alias("op"), "before", "after").where(F.col("op").isNotNull())


def apply_changes(old: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply one change per key to a snapshot: 'c' and 'u' write `after`, 'd' removes the row."""
    cols = spec.columns
    o = old.select(F.col(spec.key).alias("_k"), F.struct(*cols).alias("_row"))
    ch = changes.select(F.col(spec.key).alias("_k"), "op", "after")
    joined = o.join(ch, "_k", "full")
    row = F.when(F.col("op").isin("c", "u"), F.col("after")).when(F.col("op").isNull(), F.col("_row"))
    kept = joined.where(F.col("op").isNull() | F.col("op").isin("c", "u")).select(row.alias("_r"))
    return kept.select("_r.*")
