"""Current tables kept between runs, so that a run reads its new changes and not the whole log.

The staged version of every key lies in buckets of neighbouring keys. Most changes concern recent
keys, so a run reads and writes few buckets; all others stay where an earlier run put
them. An index of the current buckets is written with every build of the marts and
comes into use with it, in one step::

    states/<table>/version=<version>/bucket=<n>/   rows of the keys in one bucket
    builds/<version>/state/                        for each table and bucket, the version that holds it
    builds/<version>/folded/                       loads that the tables contain
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.commits import published
from changelake.functions.money import as_double, exact_sum, money
from changelake.operators.state import newest_per_key
from changelake.plans.concurrent import run_all
from changelake.plans.export import export_marts
from changelake.plans.ingest import ingest_new_files, load_files
from changelake.plans.marts import build_marts
from changelake.plans.shop import WarehouseData
from changelake.plans.warehouse import Warehouse, new_load_id
from changelake.sources.tables import read_table
from changelake.specs import TABLE_NAMES, raw_log_schema, spec_for
from changelake.workspace import new_work_dir

# Keys in one bucket: about 100 MB of rows.
BUCKET_KEYS = 1_000_000
INDEX = "table_name string, bucket bigint, version string"
FOLDED = "table_name string, load_id string"
EARLIER, REFRESH_TS = dt.datetime(2026, 4, 11), dt.datetime(2026, 4, 16, 0, 5)
# Each mart's key and the amount that is compared over its rows.
MARTS = {
    "fct_daily_sales": ("order_date", "revenue"),
    "fct_product_sales": ("product_id", "revenue"),
    "mart_user_purchase_summary": ("user_id", "lifetime_value"),
}


class StoredTables(WarehouseData):
    """Staged tables of a warehouse, brought up to date from stored ones by `refresh`."""

    def __init__(self, warehouse: Warehouse, bucket_keys: int = BUCKET_KEYS):
        super().__init__(warehouse, materialize=False)
        self.bucket_keys = bucket_keys
        self.index, self.folded = self._stored()

    def _stored(self) -> tuple[dict[str, dict[int, str]], dict[str, set[str]]]:
        """Buckets and loads of the last published build that kept its tables."""
        index, folded = {t: {} for t in TABLE_NAMES}, {t: set() for t in TABLE_NAMES}
        for version in reversed(published(self.spark, self.warehouse.path("marts"))):
            if self.warehouse.has(f"builds/{version}/state"):
                read = lambda kind, schema: self.spark.read.schema(schema).parquet(self.warehouse.path("builds", version, kind)).collect()
                for r in read("state", INDEX):
                    index[r["table_name"]][r["bucket"]] = r["version"]
                for r in read("folded", FOLDED):
                    folded[r["table_name"]].add(r["load_id"])
                break
        return index, folded

    def _buckets(self, table: str, buckets: dict[int, str]) -> DataFrame:
        schema = T.StructType([f for f in raw_log_schema(spec_for(table)).fields if f.name not in ("__op", "__deleted")])
        folders = [self.warehouse.path("states", table, f"version={v}", f"bucket={b}") for b, v in sorted(buckets.items())]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _bucket(self, table: str) -> Column:
        """Neighbouring keys share a bucket; rows without a key have one of their own."""
        return F.coalesce(F.floor(F.col(spec_for(table).key) / self.bucket_keys), F.lit(-(1 << 40)))

    def _refresh(self, table: str, version: str) -> None:
        loads = set(self.warehouse.load_ids(table))
        if self.folded[table] - loads:  # loads were replaced: what they left in the stored table can't be taken out
            self.index[table], self.folded[table] = {}, set()
        new = loads - self.folded[table]
        changes = self.warehouse.raw_loads(table).where(F.col("load_id").isin(sorted(new)) & ~F.col("__deleted"))
        touched = [r[0] for r in changes.select(self._bucket(table)).distinct().collect()] if new else []
        if touched:
            held = self._buckets(table, {b: v for b, v in self.index[table].items() if b in set(touched)})
            rows = newest_per_key(held.unionByName(changes.select(*held.columns)), spec_for(table).key)
            placed = rows.withColumn("bucket", self._bucket(table))
            placed.write.partitionBy("bucket").parquet(self.warehouse.path("states", table, f"version={version}"))
            self.index[table] |= dict.fromkeys(touched, version)
        self.folded[table] |= new

    def refresh(self, version: str) -> None:
        """Take in all loads since the last build; other readers see the result once `version` is published."""
        run_all({table: (lambda table=table: self._refresh(table, version)) for table in TABLE_NAMES})
        index = [(t, b, v) for t, buckets in self.index.items() for b, v in buckets.items()]
        folded = [(t, load) for t, loads in self.folded.items() for load in loads]
        for kind, rows, schema in (("state", index, INDEX), ("folded", folded, FOLDED)):
            self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(self.warehouse.path("builds", version, kind))

    def up_to_date(self) -> bool:
        """Whether the stored tables hold exactly the loads of the log."""
        return all(set(self.warehouse.load_ids(t)) == self.folded[t] for t in TABLE_NAMES)

    def staged(self, name: str) -> DataFrame:
        return self._buckets(name, self.index[name]).select(*spec_for(name).columns)


def refresh_marts(wh: Warehouse, now: dt.datetime, bucket_keys: int = BUCKET_KEYS) -> bool:
    """Bring stored tables, marts and their exports up to date; returns whether anything was new.

    Tables and marts change together, when the build is published. The exports, always the same
    three files, follow; a run that died before them is made up for by the next call.
    """
    tables, export = StoredTables(wh, bucket_keys), wh.path("export")
    fresh = not tables.up_to_date() or not published(wh.spark, wh.path("marts"))
    if fresh:
        version = new_load_id(now)
        tables.refresh(version)
        built = build_marts(tables)
        run_all({name: (lambda name=name: built[name].write.parquet(wh.path("builds", version, "marts", name))) for name in built})
        wh.publish_marts(version)
    current = published(wh.spark, wh.path("marts"))[-1]
    if current not in published(wh.spark, wh.path("exported")):
        export_marts({name: wh.mart(name) for name in MARTS}, export)
        wh.mark_exported(current)
    return fresh


def mart_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """What moved between two versions of a mart, in one row."""
    key, value = MARTS[name]
    others = [c for c in before.columns if c != key]
    side = lambda df, alias: df.select(F.struct(key).alias(f"{alias}_key"), F.struct(*others).alias(alias))
    both = side(before, "old").join(side(after, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    amount = lambda alias: F.coalesce(as_double(exact_sum(money(F.col(alias)[value]))), F.lit(0.0))
    had, has = F.col("old_key").isNotNull(), F.col("new_key").isNotNull()
    return both.agg(
        F.count_if(had).alias("rows_before"),
        F.count_if(has).alias("rows_after"),
        F.count_if(has & ~had).alias("rows_added"),
        F.count_if(had & ~has).alias("rows_removed"),
        F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
        amount("old").alias("revenue_before"),
        amount("new").alias("revenue_after"),
    ).select(F.lit(name).alias("mart_name"), "*")


def mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts from the lake files loaded earlier, then refresh them with the pending ones; one row per mart."""
    objects, ledger = read_table(spark, base_dir, "lake_objects"), read_table(spark, base_dir, "ingest_ledger")
    wh = Warehouse(spark, new_work_dir(spark, "refresh"))
    load_files(wh, objects.join(ledger.select("object_name"), "object_name", "left_semi"), EARLIER)
    refresh_marts(wh, EARLIER)
    before = {name: wh.mart(name) for name in MARTS}
    ingest_new_files(wh, objects, REFRESH_TS)
    refresh_marts(wh, REFRESH_TS)
    changes = [mart_changes(name, before[name], wh.mart(name)) for name in MARTS]
    return changes[0].unionByName(changes[1]).unionByName(changes[2])
