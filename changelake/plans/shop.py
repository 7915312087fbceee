"""The shop's change data as DataFrames: candidates, raw logs and table state.

``ShopData`` derives, as lazy plans over the lake objects and broker messages:

* the five raw change logs (``raw``), each range-sorted on its own arrival
  order; the table's load-order rank in the high bits keeps ``__seq`` unique
  and rising across the five logs (``records`` sequences all tables in one
  sort, as a load does);
* per-table change frames (``changes``) that carry the arrival position as a
  sortable struct instead. Ranking changes of one key needs only the order
  inside its table, so staged and live tables read just their own table's
  objects and topic (the filters reach the Parquet scan), skip the global sort
  and skip dropping redelivered copies (a copy ranks like its original).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from changelake.operators.decode import arrival_key, decoded_records
from changelake.operators.rawlog import raw_log, sequenced_records, typed_row
from changelake.operators.state import live, staged
from changelake.sources.tables import read_table
from changelake.operators.sequence import with_rising_seq
from changelake.specs import SHOP_TABLES, TABLE_NAMES, spec_for
from changelake.workspace import checkpoint_dir

# A table's records get __seq values in [rank << 56, (rank + 1) << 56); the ids inside a
# table use 33 bits for the row and leave 23 bits for up to 8 million range partitions.
TABLE_SEQ_BITS = 56


class StateSource:
    """Staged and live tables over some per-table change frames (`changes`).

    Subclasses say where changes come from and which column orders a table's
    changes by arrival (`arrival_column`).
    """

    spark: SparkSession
    materialize: bool
    arrival_column: str

    def changes(self, name: str) -> DataFrame:
        raise NotImplementedError

    def _state(self, kind: str, name: str) -> DataFrame:
        key = (kind, name)
        if key not in self._states:
            spec = spec_for(name)
            rule = staged if kind == "staged" else live
            df = rule(self.changes(name), spec, seq=self.arrival_column)
            if self.materialize:
                checkpoint_dir(self.spark)
                df = df.checkpoint(eager=True)
            self._states[key] = df
        return self._states[key]

    def staged(self, name: str) -> DataFrame:
        """Newest non-delete version per key."""
        return self._state("staged", name)

    def live(self, name: str) -> DataFrame:
        """Newest change per key, deletes honored."""
        return self._state("live", name)

    def prepare(self, kind: str = "staged", names=None) -> None:
        """Compute several table states at once (side by side when materialized)."""
        from changelake.plans.concurrent import run_all

        names = names or [s.name for s in SHOP_TABLES]
        run_all({n: (lambda n=n: self._state(kind, n)) for n in names})

    def refresh(self, version: str) -> None:
        """Take in new loads before build `version` reads the tables; sources that always read the log have nothing to do."""

    def all_staged(self) -> dict[str, DataFrame]:
        return {s.name: self.staged(s.name) for s in SHOP_TABLES}


class ShopData(StateSource):
    """Lazy views of the change data stored under `base_dir`."""

    arrival_column = "_arrival"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        use_lake: bool = True,
        use_broker: bool = True,
        materialize: bool = False,
    ):
        """`materialize` checkpoints the decoded records and table states once, for jobs that read them
        many times."""
        self.spark = spark
        self.base_dir = base_dir
        self.use_lake = use_lake
        self.use_broker = use_broker
        self.materialize = materialize
        self._states: dict[tuple[str, str], DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def objects(self) -> DataFrame | None:
        return self.table("lake_objects") if self.use_lake else None

    @cached_property
    def messages(self) -> DataFrame | None:
        return self.table("cdc_messages") if self.use_broker else None

    @cached_property
    def records(self) -> DataFrame:
        """Decoded records of all five tables with their shared `__seq`."""
        records = sequenced_records(self.objects, self.messages)
        if self.materialize:
            checkpoint_dir(self.spark)
            records = records.checkpoint(eager=True)
        return records

    def table_records(self, name: str) -> DataFrame:
        """Decoded records of one table with a `__seq` that is unique across the five tables and rises
        in arrival order: the table's place in load order sits in the high bits, so each table is
        sequenced alone and reads only its own objects and topic."""
        rank = TABLE_NAMES.index(name) + 1
        records = decoded_records(self.objects, self.messages, (name,))
        return with_rising_seq(records, "__seq", rank << TABLE_SEQ_BITS)

    def raw(self, name: str) -> DataFrame:
        return raw_log(self.table_records(name), spec_for(name))

    def changes(self, name: str) -> DataFrame:
        """Typed changes of one table with __op, __ts_ms, __deleted and `_arrival` (arrival order)."""
        spec = spec_for(name)
        records = decoded_records(self.objects, self.messages, (name,), dedupe=False)
        return records.select(
            *typed_row(spec),
            F.col("op").alias("__op"),
            F.col("ts_ms").alias("__ts_ms"),
            F.col("is_deleted").alias("__deleted"),
            arrival_key().alias("_arrival"),
        )


class WarehouseData(StateSource):
    """Staged and live tables over a warehouse's committed raw logs (ordered by `__seq`)."""

    arrival_column = "__seq"

    def __init__(self, warehouse, materialize: bool = True):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.materialize = materialize
        self._states: dict[tuple[str, str], DataFrame] = {}

    def changes(self, name: str) -> DataFrame:
        return self.warehouse.raw(name)

    def raw(self, name: str) -> DataFrame:
        return self.warehouse.raw(name)
