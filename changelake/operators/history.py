"""What the change log tells beyond the current state: order steps, product versions, lost changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.time import micros_to_ts, ts_to_micros
from changelake.operators.rawlog import typed_row
from changelake.specs import ORDERS

_DAY_MS = 86_400_000
_VERSIONED = ("sku", "name", "category", "price")


def _millis_to_ts(col: str) -> Column:
    return micros_to_ts(F.col(col) * 1000)


def order_lifecycle(stg_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Per staged order the first time each later status was seen, and the hours until delivery.

    Statuses match exactly; a step without a timed change stays null. `changes` is the orders' change
    log; repeated changes do not matter.
    """
    steps = {"paid_at": "PAID", "shipped_at": "SHIPPED", "delivered_at": "DELIVERED", "cancelled_at": "CANCELLED"}
    seen = changes.where(~F.col("__deleted") & F.col("status").isin(*steps.values())).groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == status, F.col("__ts_ms"))).alias(name) for name, status in steps.items()]
    )
    return (
        stg_orders.select("order_id", "status", "created_at")
        .join(seen, "order_id", "left")
        .select("order_id", "status", "created_at", *[_millis_to_ts(name).alias(name) for name in steps])
        .withColumn(
            "hours_to_delivery",
            (ts_to_micros("delivered_at") - ts_to_micros("created_at")) / F.lit(3_600_000_000.0),
        )
    )


def _with_neighbour(rows: DataFrame, value: str, name: str, before: bool) -> DataFrame:
    """Add `name`: `value` of the product's row just before (or after) in time.

    Rows are ordered inside one product and day; the day's first row takes the value from the
    nearest other day. So a product with very many changes is spread over its days.
    """
    order = F.col("__ts_ms").asc_nulls_first() if before else F.col("__ts_ms").desc_nulls_last()
    days = F.col("_day").asc() if before else F.col("_day").desc()
    edge = (F.max if before else F.min)(F.struct("__ts_ms", value))
    other_day = (
        rows.groupBy("product_id", "_day").agg(edge.getField(value).alias("_edge"))
        .select(F.col("product_id").alias("_product"), F.col("_day").alias("_on"),
                F.lag("_edge").over(Window.partitionBy("product_id").orderBy(days)).alias("_other"))
    )
    same_day = F.lag(value).over(Window.partitionBy("product_id", "_day").orderBy(order))
    joined = rows.withColumn("_same", same_day).join(
        other_day, F.col("product_id").eqNullSafe(F.col("_product")) & (F.col("_day") == F.col("_on"))
    )
    return joined.withColumn(name, F.coalesce("_same", "_other")).drop("_same", "_other", "_product", "_on")


def product_history(changes: DataFrame, seq: str = "__seq") -> DataFrame:
    """Every version of each product with the time it was valid.

    A version starts when sku, name, category or price differ from the running one, or when none is
    running; it ends at the next version or a delete. Of changes in one millisecond the last to
    arrive (by `seq`) counts. A change without a time comes first.
    """
    state = F.struct(F.col("__deleted").alias("deleted"), F.struct(*_VERSIONED).alias("item"))
    steps = (
        changes.groupBy("product_id", "__ts_ms").agg(F.max(F.struct(F.col(seq).alias("seq"), state.alias("state"))).alias("_last"))
        .select("product_id", "__ts_ms", F.col("_last.state").alias("_state"),
                # A change without a time has a day of its own before all others.
                F.coalesce(F.floor(F.col("__ts_ms") / _DAY_MS), F.lit(-(2**40))).alias("_day"))
    )
    steps = _with_neighbour(steps, "_state", "_before", before=True)
    running = F.coalesce(~F.col("_before.deleted"), F.lit(False))
    starts = ~F.col("_state.deleted") & ~(running & F.col("_state.item").eqNullSafe(F.col("_before.item")))
    ends = F.col("_state.deleted") & running
    turns = steps.where(starts | ends).drop("_before").withColumn("_at", F.col("__ts_ms"))
    versions = _with_neighbour(turns, "_at", "_until", before=False).where(~F.col("_state.deleted"))
    return versions.select(
        "product_id",
        "_state.item.*",
        _millis_to_ts("__ts_ms").alias("valid_from"),
        _millis_to_ts("_until").alias("valid_to"),
        F.col("_until").isNull().alias("is_current"),
    )


def lost_changes(records: DataFrame) -> DataFrame:
    """Order versions that a later change replaced although no change ever delivered them.

    `records` are decoded order records with both images. One row per distinct old image that is no
    record's new image, with the earliest change time among those that replaced it.
    """
    def image(side: str) -> Column:
        row = F.struct(*typed_row(ORDERS, f"{side}_orders"))
        return F.when(F.col(f"{side}_orders").isNotNull(), F.struct(row.alias("row"), F.lit(side == "before").alias("old")))

    images = records.select("ts_ms", F.explode(F.array(image("before"), image("after"))).alias("image"))
    images = images.where(F.col("image").isNotNull()).select("image.row.*", "image.old", "ts_ms")
    return (
        images.groupBy(*ORDERS.columns)
        .agg(F.min(F.when(F.col("old"), F.col("ts_ms"))).alias("replaced_ts_ms"), F.min("old").alias("_only_old"))
        .where("_only_old").drop("_only_old")
    )
