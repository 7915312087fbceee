"""Data tests. Each returns its violations; a test passes when it returns no rows.

Every check is one aggregation or one anti join, so it scales with the table
and never gathers rows on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import SUM_MONEY, as_double, line_amount, money


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of `column` on more than one row: value, n. Values compare exactly."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str, *report: str) -> DataFrame:
    """Rows whose `column` is null, giving the `report` columns (all columns if none)."""
    rows = df.where(F.col(column).isNull())
    return rows.select(*report) if report else rows


def check_accepted_values(df: DataFrame, column: str, values: list[str] | tuple[str, ...]) -> DataFrame:
    """Distinct non-null values outside `values` (exact, case-sensitive): value, n."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(
    child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str, name: str
) -> DataFrame:
    """Child rows whose non-null `ref` has no parent row: relationship, child_key, missing_value."""
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull())
    orphans = child.where(F.col(ref).isNotNull()).join(parents, ref, "left_anti")
    return orphans.select(
        F.lit(name).alias("relationship"),
        F.col(child_key).cast("bigint").alias("child_key"),
        F.col(ref).cast("bigint").alias("missing_value"),
    )


def shop_relationships(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The shop's three declared references over staged tables, by relationship name."""
    return {
        "orders.user_id->users": check_relationship(
            stg["orders"], "order_id", "user_id", stg["users"], "user_id", "orders.user_id->users"
        ),
        "order_items.order_id->orders": check_relationship(
            stg["order_items"], "order_item_id", "order_id", stg["orders"], "order_id", "order_items.order_id->orders"
        ),
        "order_items.product_id->products": check_relationship(
            stg["order_items"],
            "order_item_id",
            "product_id",
            stg["products"],
            "product_id",
            "order_items.product_id->products",
        ),
    }


def check_relationships(stg: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, shop_relationships(stg).values())


def check_order_totals(stg_orders: DataFrame, stg_order_items: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders whose total differs from the sum of their lines by more than `tolerance`.

    Lines are summed per order first (partial aggregation), then inner-joined to
    orders: orders without lines are not judged, lines of unknown orders do not
    count. Columns: order_id, order_total, items_total.
    """
    items = stg_order_items.groupBy("order_id").agg(
        F.sum(line_amount("quantity", "unit_price")).cast(SUM_MONEY).alias("_items")
    )
    joined = stg_orders.select("order_id", "total_amount").join(items, "order_id")
    gap = F.abs(money("total_amount") - F.col("_items"))
    return joined.where(gap > F.lit(tolerance).cast("decimal(18,2)")).select(
        "order_id", F.col("total_amount").alias("order_total"), as_double(F.col("_items")).alias("items_total")
    )
