"""Arrival order without a central counter.

Arrival order: tables in load order (users, products, inventory, orders,
order_items); within a table lake records by object name (byte order) and line
number, then broker records by partition and offset.

The records are range-partitioned on that order and sorted inside each
partition; ``monotonically_increasing_id`` then rises along the order
(partition index in the high bits, position in the low bits). That is the
sequence the change logs carry: unique and rising, not dense, with no job on
the driver and no single-task window. A dense 1..n sequence adds each
partition's starting offset, computed from per-partition counts (one row per
partition, so the prefix sum runs over a table bounded by the partition count).

Range partitioning and the sort are deterministic for a total order, so a
recomputed partition after a lost executor gets the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.specs import TABLE_NAMES
from changelake.workspace import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def table_rank(col: str = "table_name") -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in TABLE_NAMES]), F.col(col))


def arrival_order(df: DataFrame) -> list[Column]:
    """Sort keys of the arrival order; needs the position columns of a decoded record."""
    return [
        table_rank().asc(),
        F.when(F.col("origin") == "lake", 0).otherwise(1).asc(),
        F.col("object_name").asc(),
        F.col("line_no").asc(),
        F.col("partition").asc(),
        F.col("offset").asc(),
    ]


def with_rising_seq(records: DataFrame, name: str = "seq", base: Column | int = 0,
                    num_partitions: int | None = None) -> DataFrame:
    """Add a unique bigint `name` that rises along the arrival order, starting at `base`."""
    order = arrival_order(records)
    ranged = records.repartitionByRange(num_partitions, *order) if num_partitions else records.repartitionByRange(*order)
    base_col = base if isinstance(base, Column) else F.lit(base).cast("bigint")
    return ranged.sortWithinPartitions(*order).withColumn(name, base_col + F.monotonically_increasing_id())


def with_dense_seq(records: DataFrame, name: str = "seq") -> DataFrame:
    """Add `name` = 1, 2, 3, ... along the arrival order, with no gaps.

    The rising ids are checkpointed (to the session's checkpoint folder) so the
    per-partition counts and the rows come from the same materialization.
    """
    checkpoint_dir(records.sparkSession)
    ided = with_rising_seq(records, "_mid").checkpoint(eager=True)
    part = F.shiftright("_mid", _ROW_BITS)
    counts = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: the prefix sum is bounded by the partition count.
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    joined = ided.withColumn("_part", part).join(F.broadcast(starts), "_part")
    seq = F.col("_start") + (F.col("_mid") - F.shiftleft("_part", _ROW_BITS)) + 1
    return joined.withColumn(name, seq.cast("bigint")).drop("_part", "_start", "_mid")
