"""Loading lake files into the warehouse's typed change logs.

A load run takes every lake file of the five shop tables that the ledger does
not list, decodes its lines, appends typed rows (with a fresh ``__seq`` above
all earlier ones, rising in arrival order) to the raw logs, quarantines lines
that cannot be loaded, appends one latency row per table, and finally records
the files in the ledger (the commit). The run time is passed in; nothing reads
the clock.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import latency
from changelake.operators.decode import POSITION_COLUMNS, change_candidates, parse_candidates
from changelake.operators.erasure import erase_rows
from changelake.operators.rawlog import raw_log
from changelake.operators.sequence import with_rising_seq
from changelake.plans.concurrent import run_all
from changelake.functions.time import ts_literal
from changelake.plans.warehouse import Warehouse, load_prefix, new_load_id
from changelake.sources.lake import shop_objects, table_of_object
from changelake.sources.tables import read_table
from changelake.specs import SHOP_TABLES, TABLE_NAMES, USERS
from changelake.workspace import new_work_dir

log = logging.getLogger(__name__)


def load_files(wh: Warehouse, objects: DataFrame, run_ts: dt.datetime, load_id: str | None = None,
               rebuild: bool = False) -> DataFrame:
    """Load the lake objects in `objects` (already known to be new) as one committed load.

    With `rebuild` the load replaces everything loaded before, and logs no latency: its changes are old.

    Returns table_name, files_loaded, events_loaded, lines_rejected for every
    table with at least one loaded file.
    """
    spark = wh.spark
    load_id = load_id or new_load_id(run_ts)
    generation = wh.generation() + rebuild
    files = shop_objects(objects).select("object_name", "table_name")
    base = wh.max_seq().select(F.coalesce(F.col("max_seq") + 1, F.lit(0)).alias("b")).first()["b"]
    # Lines are numbered together before they are parsed (bad lines only leave gaps in __seq): to find its ranges, the
    # sort reads its input an extra time. The five logs, the quarantine, the latency rows and the counts
    # then read the columns that they need from one stored copy, which lies sorted by table.
    lines = with_rising_seq(change_candidates(objects, None), "__seq", int(base))
    parsed, folder = parse_candidates(lines), new_work_dir(spark, "parsed-changes")
    parsed.write.mode("overwrite").parquet(folder)
    candidates = spark.read.schema(parsed.schema).parquet(folder)
    records = candidates.where("is_record")
    bad = candidates.where(~F.col("is_record"))
    erased = wh.erased_users()

    def rows(spec):
        log = raw_log(records, spec)
        return erase_rows(log, erased, arriving=True) if spec == USERS and erased is not None else log

    writes = {spec.name: (lambda spec=spec: wh.append_raw(spec.name, rows(spec), load_id)) for spec in SHOP_TABLES}
    writes["quarantine"] = lambda: wh.append_quarantine(
        bad.select(*POSITION_COLUMNS, "reason", F.col("text").alias("raw_text")), load_id
    )
    if not rebuild:
        writes["latency"] = lambda: wh.append_latency(
            latency.latency_stats(latency.event_latency(records, run_ts), run_ts), load_id
        )
    run_all(writes)
    wh.record_load(run_ts, records.agg(F.max("__seq").alias("max_seq")), load_id)
    # The commit comes only after every write above has finished.
    wh.commit(files.select("object_name"), run_ts, load_id, generation)

    per_file = files.groupBy("table_name").agg(F.count(F.lit(1)).alias("files_loaded"))
    per_table = candidates.groupBy("table_name").agg(
        F.count_if("is_record").alias("events_loaded"), F.count_if(~F.col("is_record")).alias("lines_rejected")
    )
    return per_file.join(per_table, "table_name", "left").select(
        "table_name",
        F.col("files_loaded").cast("bigint"),
        F.coalesce("events_loaded", F.lit(0)).cast("bigint").alias("events_loaded"),
        F.coalesce("lines_rejected", F.lit(0)).cast("bigint").alias("lines_rejected"),
    )


class LoadFailed(RuntimeError):
    """Some tables' new files could not be loaded; `tables` names them. All others were."""

    def __init__(self, tables: list[str]):
        super().__init__(f"could not load: {', '.join(tables)}")
        self.tables = tables


def pending_names(wh: Warehouse, lake: DataFrame) -> DataFrame:
    """Names and tables of the shop tables' files that no load has taken in, found without reading any file's content."""
    names = shop_objects(lake.select("object_name"))
    return names.join(wh.ledger().select("object_name"), "object_name", "left_anti")


def ingest_new_files(wh: Warehouse, objects: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One scheduled load: take in only the lake files the ledger does not list.

    With no new files nothing is written (no raw rows, no latency row) and the result is
    empty. If the load fails, every table is loaded on its own, so that one table's unreadable files don't
    hold up the others; then `LoadFailed` is raised. What failed stays pending for the next load.
    """
    lake, folder = wh.lake(objects), new_work_dir(wh.spark, "pending")
    # Stored names have a known size: if they are few, Spark sends them to the files instead of shuffling contents.
    pending_names(wh, lake).write.mode("overwrite").parquet(folder)
    pending = wh.spark.read.parquet(folder)
    tables = sorted(r["table_name"] for r in pending.select("table_name").distinct().collect())
    if not tables:
        return wh.spark.createDataFrame([], "table_name string, files_loaded bigint, events_loaded bigint, "
                                            "lines_rejected bigint")
    files_of = lambda names: lake.join(names.select("object_name"), "object_name", "left_semi")
    try:
        return load_files(wh, files_of(pending), run_ts)
    except Exception:
        log.exception("load failed; loading every table on its own")
    failed = []
    for table in tables:
        try:
            load_files(wh, files_of(pending.where(F.col("table_name") == table)).where(table_of_object() == table), run_ts)
        except Exception:
            log.exception("could not load %s", table)
            failed.append(table)
    if failed:
        raise LoadFailed(failed)
    return load_report(wh, objects, run_ts).where("files_loaded > 0").select(
        "table_name", "files_loaded", "events_loaded", "lines_rejected"
    )


def load_report(wh: Warehouse, objects: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """What the run at `run_ts` found and loaded, one row for each shop table.

    Returns run_ts, table_name, files_pending (in the lake and not loaded before the run), files_loaded,
    events_loaded, lines_rejected, log_rows (all rows of the table's log) and max_latency_seconds
    (null without any measured change).
    """
    spark, run = wh.spark, F.col("load_id").startswith(load_prefix(run_ts))
    ledger = wh.ledger().select("object_name", run.alias("now"))
    files = shop_objects(wh.lake(objects).select("object_name")).join(ledger, "object_name", "left").groupBy("table_name").agg(
        F.count_if(F.coalesce("now", F.lit(True))).alias("files_pending"), F.count_if("now").alias("files_loaded")
    )
    rows = reduce(DataFrame.unionByName, [
        wh.raw_loads(name).agg(F.count_if(run).alias("events_loaded"), F.count(F.lit(1)).alias("log_rows"))
        .withColumn("table_name", F.lit(name)) for name in TABLE_NAMES
    ])
    rejected = wh.quarantine(run_ts).groupBy("table_name").agg(F.count(F.lit(1)).alias("lines_rejected"))
    latencies = wh.latency_log().where(F.col("run_ts") == ts_literal(run_ts)).select("table_name", "max_latency_seconds")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return rows.join(files, "table_name", "left").join(rejected, "table_name", "left").join(latencies, "table_name", "left").select(
        ts_literal(run_ts).alias("run_ts"), "table_name", *map(count, ("files_pending", "files_loaded", "events_loaded")),
        count("lines_rejected"), "log_rows", "max_latency_seconds",
    )


def replay_lake(wh: Warehouse, objects: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rebuild the raw logs of `wh` from the whole lake, in place of everything loaded before.

    Returns one row per shop table: table_name, files_loaded (objects under
    raw/<table>/), events_loaded (lake records of the table).
    """
    summary = load_files(wh, wh.lake(objects), run_ts, rebuild=True)
    tables = wh.spark.createDataFrame([(t,) for t in TABLE_NAMES], "table_name string")
    return tables.join(summary, "table_name", "left").select(
        "table_name",
        F.coalesce("files_loaded", F.lit(0)).cast("bigint").alias("files_loaded"),
        F.coalesce("events_loaded", F.lit(0)).cast("bigint").alias("events_loaded"),
    )


# The load run the ingest jobs perform (UTC).
DEFAULT_RUN_TS = dt.datetime(2026, 4, 16, 0, 5, 0)


def incremental_ingest(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the lake files that the stored ingest ledger does not list into a new warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.seed_ledger(read_table(spark, base_dir, "ingest_ledger"))
    return ingest_new_files(wh, read_table(spark, base_dir, "lake_objects"), run_ts)


def lake_replay(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild the five raw logs from the whole lake with a fresh ledger."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse-replay"))
    return replay_lake(wh, read_table(spark, base_dir, "lake_objects"), run_ts)
