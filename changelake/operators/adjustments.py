"""Pending restock and price-change requests applied to stock and prices.

Restocks add up, so they are summed with an ordinary (map-side combined)
aggregation. A request without its amount (no quantity, no factor) is counted
but changes nothing: the source columns it would update are NOT NULL. Price changes do not commute: each step rounds to cents, so
they are applied in request order. The requests are hash-partitioned by
product and sorted inside each partition, and one pass over the sorted stream
(Arrow batches, constant memory per task) folds the steps; a product with
many requests is streamed, never gathered into one array.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.money import money

_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("new_price", T.DecimalType(18, 2)),
        T.StructField("reprices", T.LongType()),
    ]
)


def clean_requests(adjustments: DataFrame) -> DataFrame:
    """Distinct requests with kind trimmed and lower-cased; unknown kinds and null products dropped."""
    kind = F.lower(F.trim(F.col("kind")))
    return (
        adjustments.dropDuplicates()
        .withColumn("kind", kind)
        .where(F.col("kind").isin("restock", "reprice") & F.col("product_id").isNotNull())
    )


def apply_reprices(reprices: DataFrame, products: DataFrame) -> DataFrame:
    """New price per repriced product: steps in (requested_at, adjustment_id) order, each rounded to cents."""

    # Defined here so it ships to the workers by value, without installing this package there.
    def fold_prices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fold price steps over rows sorted by product and request order, carrying state across batches."""
        cent = Decimal("0.01")
        current_id, price, steps = None, None, 0
        for batch in batches:
            out = []
            for pid, start, factor in zip(batch["product_id"], batch["old_price"], batch["factor"]):
                if pid != current_id:
                    if current_id is not None:
                        out.append((current_id, price, steps))
                    current_id, price, steps = pid, start, 0
                if price is not None and factor is not None:
                    price = (price * factor).quantize(cent, rounding=ROUND_HALF_UP)
                steps += 1
            if out:
                yield pd.DataFrame(out, columns=["product_id", "new_price", "reprices"])
        if current_id is not None:
            yield pd.DataFrame([(current_id, price, steps)], columns=["product_id", "new_price", "reprices"])

    steps = reprices.join(products.select("product_id", money("price").alias("old_price")), "product_id").select(
        "product_id",
        "old_price",
        # The factor as its shortest decimal text, exactly.
        F.col("price_factor").cast("decimal(20,10)").alias("factor"),
        "requested_at",
        "adjustment_id",
    )
    ordered = steps.repartition("product_id").sortWithinPartitions("product_id", "requested_at", "adjustment_id")
    return ordered.select("product_id", "old_price", "factor").mapInPandas(fold_prices, _FOLD_SCHEMA)


def restock_and_reprice(adjustments: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Apply requests to staged products and inventory.

    One row per known product with an applicable request: product_id, old_price,
    new_price, old_stock, new_stock (null without an inventory row), restocks,
    reprices.
    """
    requests = clean_requests(adjustments).join(products.select("product_id"), "product_id", "left_semi")
    restocks = requests.where(F.col("kind") == "restock").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("restocks"), F.sum("quantity_added").alias("_added")
    )
    new_prices = apply_reprices(requests.where(F.col("kind") == "reprice"), products)
    touched = restocks.join(new_prices, "product_id", "full")
    base = products.select("product_id", F.col("price").alias("old_price")).join(
        inventory.select("product_id", F.col("quantity").alias("old_stock")), "product_id", "left"
    )
    joined = touched.join(base, "product_id")
    return joined.select(
        "product_id",
        F.col("old_price").cast("double").alias("old_price"),
        F.coalesce(F.col("new_price"), money("old_price")).cast("double").alias("new_price"),
        F.col("old_stock").cast("bigint").alias("old_stock"),
        (F.col("old_stock") + F.coalesce(F.col("_added"), F.lit(0))).cast("bigint").alias("new_stock"),
        F.coalesce(F.col("restocks"), F.lit(0)).cast("bigint").alias("restocks"),
        F.coalesce(F.col("reprices"), F.lit(0)).cast("bigint").alias("reprices"),
    )
