"""Current state of a keyed table from its change log.

The newest change per key wins: greatest ``__ts_ms`` (null below every value),
then greatest ``__seq`` (later arrival). Two delete policies:

* ``"ignore"`` (staging): deletes are dropped *before* ranking, so a deleted
  row keeps its previous version.
* ``"apply"``: rank every change, then drop keys whose newest change is a delete.

``row_number() = 1`` lets Spark plan a partial ``WindowGroupLimit`` before the
shuffle, so each task forwards one row per key. That limit sorts all rows of its task,
so changes are spread first: how much one task sorts does not depend on the size of the
input's files. A hot key is spread over several tasks and does not pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.specs import TableSpec


# Over how many tasks the changes of one key are spread, at most.
KEY_SPREAD = 16


def newest_per_key(changes: DataFrame, key: str, ts: str = "__ts_ms", seq: str = "__seq") -> DataFrame:
    """The newest row per `key` (ts desc nulls last, then `seq` desc; `seq` may be any orderable column)."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc_nulls_last(), F.col(seq).desc())
    spread = changes.repartition(F.col(key), F.pmod(F.xxhash64(seq), F.lit(KEY_SPREAD)))
    return spread.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_state(raw: DataFrame, spec: TableSpec, deletes: str = "apply", seq: str = "__seq") -> DataFrame:
    """State of `spec` from its change log; `deletes` is 'apply' or 'ignore'.

    `seq` names the arrival-order column that breaks ties between changes of
    the same millisecond: the log's ``__seq``, or any column that orders the
    table's changes by arrival.
    """
    if deletes == "ignore":
        return newest_per_key(raw.where(~F.col("__deleted")), spec.key, seq=seq).select(*spec.columns)
    if deletes == "apply":
        return newest_per_key(raw, spec.key, seq=seq).where(~F.col("__deleted")).select(*spec.columns)
    raise ValueError(f"deletes must be 'apply' or 'ignore', not {deletes!r}")


def staged(raw: DataFrame, spec: TableSpec, seq: str = "__seq") -> DataFrame:
    """Staging model: newest non-delete version per key."""
    return latest_state(raw, spec, deletes="ignore", seq=seq)


def live(raw: DataFrame, spec: TableSpec, seq: str = "__seq") -> DataFrame:
    """Live table: newest change per key with deletes honored."""
    return latest_state(raw, spec, deletes="apply", seq=seq)
