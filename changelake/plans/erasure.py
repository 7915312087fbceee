"""Removing names and e-mails of deleted accounts from the warehouse and the lake.

Staging keeps the last version of deleted rows, so the customer mart and its export would go
on showing them. Erasing writes the affected loads of the users' log and the
affected lake files anew, remembers the accounts for changes that arrive later, and
rebuilds the mart. One commit puts log, lake and list in use together.

Files and folders that were replaced are no longer read, but stay on disk until they are removed:
`lake_replaced` and `log_replaced` in the warehouse folder name them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.erasure import PERSONAL, erase_lines, erase_rows, erased_users
from changelake.plans.export import export_marts
from changelake.plans.marts import user_summary
from changelake.plans.shop import ShopData, WarehouseData
from changelake.plans.warehouse import Warehouse, new_load_id, replacement_name
from changelake.sources.lake import BROKEN_LINES, VALUE_BREAK, content_lines, shop_objects
from changelake.sources.tables import read_table
from changelake.specs import ORDERS, USERS
from changelake.workspace import new_work_dir

MART = "mart_user_purchase_summary"
ERASE_TS = dt.datetime(2026, 5, 5)


def _cleaned_files(objects: DataFrame, erased: DataFrame, load_id: str) -> DataFrame:
    """The users' files that hold erased values, without them: old_name and the columns of a lake file."""
    users = shop_objects(objects).where(F.col("table_name") == USERS.name)
    lines = users.select("object_name", F.posexplode(content_lines()).alias("place", "line"))
    edited = erase_lines(lines.withColumn("old_line", F.col("line")), erased)
    changed = F.max(F.col("line") != F.col("old_line"))
    texts = edited.groupBy("object_name").agg(
        changed.alias("changed"), F.array_sort(F.collect_list(F.struct("place", "line")))["line"].alias("lines")
    )
    broken = F.col("object_name").endswith(BROKEN_LINES)
    content = F.when(broken, F.array_join("lines", VALUE_BREAK)).otherwise(F.array_join("lines", "\n"))
    return texts.where("changed").join(users.select("object_name", "uploaded_at"), "object_name").select(
        F.col("object_name").alias("old_name"),
        replacement_name(F.col("object_name"), load_id).alias("object_name"),
        content.alias("content"),
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        "uploaded_at",
    )


def erase_users(wh: Warehouse, objects: DataFrame, now: dt.datetime) -> bool:
    """Erase the personal values of deleted accounts from the users' log and lake files.

    Returns whether there was anything to erase. Run it between loads.
    """
    log = wh.raw_loads(USERS.name)
    erased = erased_users(log)
    held = F.coalesce(*[F.col(c) for c in PERSONAL]).isNotNull()
    touched = log.where(held).join(erased, F.col(USERS.key) == F.col("erased_id"), "left_semi").select("load_id").distinct()
    loads = sorted(r["load_id"] for r in touched.collect())  # one name for each load
    load_id = new_load_id(now)
    work = new_work_dir(wh.spark, "erasure")
    _cleaned_files(wh.lake(objects), erased, load_id).write.mode("overwrite").parquet(work)
    files = wh.spark.read.parquet(work)
    if not loads and files.isEmpty():
        return False
    if loads:
        wh.append_raw(USERS.name, erase_rows(log.where(F.col("load_id").isin(loads)), erased), load_id)
        wh.replace_loads(USERS.name, loads, load_id)
    wh.remember_erased(erased, load_id)
    wh.stage_lake_files(files, load_id)
    names = files.select("old_name", "object_name")
    held_by_log = names.join(wh.ledger().select(F.col("object_name").alias("old_name"), "loaded_at"), "old_name")
    wh.swap_lake_files(names.select(F.col("old_name").alias("object_name")), held_by_log, load_id)
    return True


def rebuild_customer_mart(wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Build the customer mart anew from the logs, make it current and replace its export."""
    version = new_load_id(now)
    user_summary(WarehouseData(wh, materialize=False)).write.parquet(wh.path("builds", version, "marts", MART))
    wh.publish_marts(version)
    return export_marts({MART: wh.mart(MART)}, wh.path("export"))


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load users and orders into a new warehouse, erase deleted accounts, and return the users' log."""
    wh, data = Warehouse(spark, new_work_dir(spark, "erased-users")), ShopData(spark, base_dir)
    objects, first_load = read_table(spark, base_dir, "lake_objects"), new_load_id(ERASE_TS)
    for table in (USERS.name, ORDERS.name):
        wh.append_raw(table, data.raw(table), first_load)
    loaded = shop_objects(objects).where(F.col("table_name").isin(USERS.name, ORDERS.name))
    wh.commit(loaded.select("object_name"), ERASE_TS, first_load)
    erase_users(wh, objects, ERASE_TS)
    rebuild_customer_mart(wh, ERASE_TS)
    return wh.raw(USERS.name)
