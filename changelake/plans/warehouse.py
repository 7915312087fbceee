"""A folder of Parquet tables that the scheduled load appends to.

Layout under the warehouse root::

    raw/<table>/load_id=<id>/     typed change logs (one per shop table)
    quarantine/load_id=<id>/      candidates that could not be loaded
    latency_log/load_id=<id>/     one latency row per table and load run
    loads/load_id=<id>/           one row per load: run time, highest __seq
    lake_files/load_id=<id>/      lake files written in place of others
    lake_replaced/load_id=<id>/   names of the lake files they replace
    log_replaced/load_id=<id>/    loads whose rows of a table were written anew
    erased_users/load_id=<id>/    deleted accounts whose personal values must not come back
    ledger/load_id=<id>/          lake files taken in by a load
    commits/<generation>~<id>     an empty file per finished load
    builds/<version>/marts/<mart> the marts of one build
    marts/<version>               an empty file per finished build; the last one is current
    exported/<version>            an empty file per build whose marts were exported
    run_status/                   stage outcomes per scheduled run
    check_log/                    two quality checks per scheduled run

The file in ``commits`` is created last, in one step, and is the commit point of a
load: readers, the ledger's included, only see rows whose ``load_id`` has one. The
ids come from listing that folder, so reads prune uncommitted folders while
planning. A load that dies half-way leaves rows under an uncommitted id that no
reader sees, and its files stay pending, so the next load takes them in again
exactly once. Nothing is ever deleted or overwritten; every load writes new
folders.

Rebuilding the logs from the whole lake starts a new generation: the rebuild's commit
puts all earlier loads out of use in the same step. A load that began before and
commits after it counts for the old generation, so its files stay pending and are
loaded once more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.commits import hadoop_path, publish, published
from changelake.functions.time import ts_literal
from changelake.sources.lake import BROKEN_LINES
from changelake.specs import raw_log_schema, spec_for

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("load_id", T.StringType()),
    ]
)
LATENCY_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("avg_latency_seconds", T.DoubleType()),
        T.StructField("max_latency_seconds", T.DoubleType()),
        T.StructField("p95_latency_seconds", T.DoubleType()),
    ]
)
LOADS_SCHEMA = T.StructType(
    [T.StructField("run_ts", T.TimestampNTZType()), T.StructField("max_seq", T.LongType())]
)
LAKE_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)
NAMES_SCHEMA = T.StructType(LAKE_SCHEMA.fields[:1])
REPLACED_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("old_load_id", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_text", T.StringType()),
    ]
)


ERASED_SCHEMA = T.StructType([T.StructField("erased_id", T.LongType()), T.StructField("until_ms", T.LongType())])


def load_prefix(run_ts: dt.datetime) -> str:
    """What the ids of all loads of one run begin with."""
    return f"{run_ts:%Y%m%dT%H%M%S%f}-"


def new_load_id(run_ts: dt.datetime) -> str:
    """A unique id that sorts by run time."""
    return load_prefix(run_ts) + uuid.uuid4().hex[:8]


def replacement_name(name: Column, load_id: str) -> Column:
    """A new name for a lake file that is written anew by `load_id`; it sorts where `name` does."""
    bare = F.regexp_replace(name, r"(-[0-9a-f]{8})?(\.[^./]*)?$", "")  # without the mark of an earlier rewrite
    return F.concat(bare, F.lit(f"-{load_id[-8:]}"), F.when(name.endswith(BROKEN_LINES), BROKEN_LINES).otherwise(".jsonl"))


class Warehouse:
    """The warehouse folder at `root` (any Hadoop-supported URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, rel: str, schema: T.StructType) -> DataFrame:
        """A partitioned table, or an empty one with the same columns when nothing was written yet."""
        full = T.StructType(list(schema.fields) + [T.StructField("load_id", T.StringType())])
        if not self.has(rel):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(rel))

    def has(self, rel: str) -> bool:
        """Whether there is anything at `rel` in the warehouse folder."""
        fs, path = hadoop_path(self.spark, self.path(rel))
        return fs.exists(path)

    def _append(self, df: DataFrame, rel: str, load_id: str) -> None:
        df.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(self.path(rel))

    # -- the commit log ---------------------------------------------------------------------------

    def ledger(self) -> DataFrame:
        """Committed ledger entries: object_name, loaded_at, load_id."""
        return self.committed(self._read("ledger", T.StructType(LEDGER_SCHEMA.fields[:2])))

    def _commits(self) -> list[tuple[int, str]]:
        """Generation and id of every finished load."""
        marks = [mark.split("~", 1) for mark in published(self.spark, self.path("commits"))]
        return [(int(generation), load_id) for generation, load_id in marks]

    def generation(self) -> int:
        """How often the logs were rebuilt from the whole lake."""
        return max((generation for generation, _ in self._commits()), default=0)

    def committed_ids(self) -> list[str]:
        """Ids of the finished loads that make up the current logs."""
        commits = self._commits()
        newest = max((generation for generation, _ in commits), default=0)
        return [load_id for generation, load_id in commits if generation == newest]

    def _publish(self, load_id: str, generation: int | None) -> None:
        generation = self.generation() if generation is None else generation
        publish(self.spark, self.path("commits"), f"{generation:06d}~{load_id}")

    def committed(self, df: DataFrame) -> DataFrame:
        """Rows of `df` written by committed loads (a partition filter, pruned while planning)."""
        return df.where(F.col("load_id").isin(self.committed_ids()))

    def seed_ledger(self, entries: DataFrame, load_id: str = "0-seed") -> None:
        """Record files loaded before this warehouse existed (object_name, loaded_at)."""
        self._append(entries.select("object_name", F.col("loaded_at").cast("timestamp_ntz")), "ledger", load_id)
        self._publish(load_id, None)

    def commit(self, object_names: DataFrame, loaded_at: dt.datetime, load_id: str, generation: int | None = None) -> None:
        """List the loaded files and make the load visible, in the current generation unless another is given."""
        self._append(object_names.select("object_name", ts_literal(loaded_at).alias("loaded_at")), "ledger", load_id)
        self._publish(load_id, generation)

    # -- the lake -------------------------------------------------------------------------------

    def lake(self, objects: DataFrame) -> DataFrame:
        """`objects`, with the files that finished swaps wrote in place of those they replaced."""
        if not self.has("lake_replaced"):
            return objects
        swaps = F.col("load_id").isin([load_id for _, load_id in self._commits()])
        files = self._read("lake_files", LAKE_SCHEMA).where(swaps)
        replaced = self._read("lake_replaced", NAMES_SCHEMA).where(swaps).select("object_name")
        columns = [c for c in objects.columns if c in LAKE_SCHEMA.fieldNames()]
        both = objects.select(*columns).unionByName(files.select(*columns))
        return both.join(replaced, "object_name", "left_anti").select(*columns)

    def stage_lake_files(self, files: DataFrame, load_id: str) -> DataFrame:
        """Write new lake files, which no reader sees before `swap_lake_files`, and return them."""
        self._append(files.select(*LAKE_SCHEMA.fieldNames()), "lake_files", load_id)
        return self._read("lake_files", LAKE_SCHEMA).where(F.col("load_id") == load_id)

    def swap_lake_files(self, replaced: DataFrame, loaded: DataFrame, load_id: str) -> None:
        """Put the staged files in the place of those named in `replaced`, in one step.

        `loaded` (object_name, loaded_at) are the new files whose lines the logs already hold.
        """
        self._append(replaced.select("object_name"), "lake_replaced", load_id)
        self._append(loaded.select("object_name", "loaded_at"), "ledger", load_id)
        self._publish(load_id, None)

    # -- erased accounts --------------------------------------------------------------------------

    def remember_erased(self, erased: DataFrame, load_id: str) -> None:
        """Keep the accounts in `erased` for changes that arrive later."""
        self._append(erased.select(*ERASED_SCHEMA.fieldNames()), "erased_users", load_id)

    def erased_users(self) -> DataFrame | None:
        """Every erased account with its last delete, also of loads before a rebuild; None if nobody ever was."""
        if not self.has("erased_users"):
            return None
        rows = self._read("erased_users", ERASED_SCHEMA).where(F.col("load_id").isin([i for _, i in self._commits()]))
        return rows.groupBy("erased_id").agg(F.max("until_ms").alias("until_ms"))

    # -- tables ---------------------------------------------------------------------------------

    def load_ids(self, table: str) -> list[str]:
        """Ids of the loads whose rows make up the log of `table`."""
        committed = self.committed_ids()
        if not self.has("log_replaced"):
            return committed
        replaced = self.committed(self._read("log_replaced", REPLACED_SCHEMA)).where(F.col("table_name") == table)
        old = {r["old_load_id"] for r in replaced.select("old_load_id").collect()}
        return [load_id for load_id in committed if load_id not in old]

    def raw(self, table: str) -> DataFrame:
        """The committed typed change log of `table`."""
        return self.raw_loads(table).select(*raw_log_schema(spec_for(table)).fieldNames())

    def raw_loads(self, table: str) -> DataFrame:
        """The log of `table` with the id of the load that wrote each row."""
        return self._read(f"raw/{table}", raw_log_schema(spec_for(table))).where(F.col("load_id").isin(self.load_ids(table)))

    def replace_loads(self, table: str, old_load_ids: list[str], load_id: str) -> None:
        """With its commit, `load_id` takes the place of earlier loads in the log of `table`."""
        old = self.spark.createDataFrame([(table, old) for old in old_load_ids], REPLACED_SCHEMA)
        self._append(old, "log_replaced", load_id)

    def latency_log(self) -> DataFrame:
        """Latencies of every finished load, also of those before a rebuild."""
        rows = self._read("latency_log", LATENCY_SCHEMA)
        return rows.where(F.col("load_id").isin([i for _, i in self._commits()])).select(*LATENCY_SCHEMA.fieldNames())

    def quarantine(self, run_ts: dt.datetime | None = None) -> DataFrame:
        """Lines that could not be loaded: all, or those of one run."""
        rows = self.committed(self._read("quarantine", QUARANTINE_SCHEMA))
        if run_ts is not None:
            rows = rows.where(F.col("load_id").startswith(load_prefix(run_ts)))
        return rows.select(*QUARANTINE_SCHEMA.fieldNames())

    def max_seq(self) -> DataFrame:
        """One row, one column `max_seq`: the largest committed __seq (null if none), from the loads table."""
        loads = self.committed(self._read("loads", LOADS_SCHEMA))
        return loads.agg(F.max("max_seq").alias("max_seq"))

    def record_load(self, run_ts: dt.datetime, max_seq: DataFrame, load_id: str) -> None:
        """Write the load's summary row (`max_seq`: one row with column max_seq) before its commit."""
        self._append(max_seq.select(ts_literal(run_ts).alias("run_ts"), F.col("max_seq").cast("bigint")),
                     "loads", load_id)

    def append_raw(self, table: str, rows: DataFrame, load_id: str) -> None:
        self._append(rows.select(*raw_log_schema(spec_for(table)).fieldNames()), f"raw/{table}", load_id)

    def append_latency(self, rows: DataFrame, load_id: str) -> None:
        self._append(rows.select(*LATENCY_SCHEMA.fieldNames()), "latency_log", load_id)

    def append_quarantine(self, rows: DataFrame, load_id: str) -> None:
        self._append(rows.select(*QUARANTINE_SCHEMA.fieldNames()), "quarantine", load_id)

    # -- marts ------------------------------------------------------------------------------------

    def publish_marts(self, version: str) -> None:
        """Make the marts under `builds/<version>` the current ones, unless a later version is."""
        publish(self.spark, self.path("marts"), version)

    def mark_exported(self, version: str) -> None:
        """Note that the exported files show the marts of `version`."""
        publish(self.spark, self.path("exported"), version)

    def mart(self, name: str) -> DataFrame:
        """The current version of mart `name`: the one of the last build that made it."""
        for version in reversed(published(self.spark, self.path("marts"))):
            if self.has(f"builds/{version}/marts/{name}"):
                return self.spark.read.parquet(self.path("builds", version, "marts", name))
        raise FileNotFoundError(f"{name} was not built under {self.root}")
