"""The source database's declared constraints, checked on a table state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators import checks
from changelake.specs import SHOP_TABLES

UNIQUE = (("users", "email"), ("products", "sku"))
FOREIGN_KEYS = (
    ("inventory", "product_id", "products", "product_id"),
    ("orders", "user_id", "users", "user_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Null count of every column in one pass, unpivoted to one row per constraint."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column", "violations").select(
        F.concat(F.lit(f"{table}_"), F.col("column"), F.lit("_not_null")).alias("constraint_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def source_constraints(state: dict[str, DataFrame]) -> DataFrame:
    """constraint_name, violations, status ('PASS' when 0) for not-null, unique and foreign keys."""
    parts = [_null_counts(state[s.name], s.name, s.columns) for s in SHOP_TABLES]
    for table, column in UNIQUE:
        parts.append(
            checks.check_unique(state[table], column).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            .select(F.lit(f"{table}_{column}_unique").alias("constraint_name"), "violations")
        )
    for child, ref, parent, parent_key in FOREIGN_KEYS:
        parents = state[parent].select(F.col(parent_key).alias(ref))
        orphans = state[child].where(F.col(ref).isNotNull()).join(parents, ref, "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            .select(F.lit(f"{child}_{ref}_fk").alias("constraint_name"), "violations")
        )
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))
