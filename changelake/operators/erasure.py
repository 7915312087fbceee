"""Erasing personal values of deleted accounts from change logs and envelopes.

An account is erased when its newest change is a delete. The list of erased accounts holds the
time of that delete, so that changes which arrive later are told apart: older versions of
the account are erased too, an account that is opened again afterwards is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.operators.state import newest_per_key
from changelake.specs import USERS

PERSONAL = ("email", "full_name")
_NEVER = -(1 << 63)  # changes without a time count as the oldest

# A personal field of a JSON text with its value, unless that is null. A text that was cut off may end inside the value.
_FIELD = (
    rf'"({"|".join(PERSONAL)})"\s*:\s*(?!null)'
    r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?$)|[^",{}\[\]\s][^,{}\[\]\s]*+)'
)


def erased_users(log: DataFrame) -> DataFrame:
    """Accounts of the users' log whose newest change is a delete: erased_id, until_ms (time of the delete)."""
    newest = newest_per_key(log.where(F.col(USERS.key).isNotNull()), USERS.key)
    until = F.coalesce("__ts_ms", F.lit(_NEVER)).alias("until_ms")
    return newest.where("__deleted").select(F.col(USERS.key).alias("erased_id"), until)


def _erased(ts_ms: Column, later_than_delete: Column) -> Column:
    at = F.coalesce(ts_ms, F.lit(_NEVER))
    return F.coalesce((at < F.col("until_ms")) | ((at == F.col("until_ms")) & ~later_than_delete), F.lit(False))


def erase_rows(rows: DataFrame, erased: DataFrame, arriving: bool = False) -> DataFrame:
    """Rows of the users' log without the personal values of erased accounts.

    Rows that are `arriving` come after the delete: those of the same millisecond belong to an account opened again.
    """
    joined = rows.join(erased, F.col(USERS.key) == F.col("erased_id"), "left")
    gone = _erased(F.col("__ts_ms"), ~F.col("__deleted") & F.lit(arriving))
    blank = {c: F.when(~gone, F.col(c)) for c in PERSONAL}
    return joined.withColumns(blank).select(*rows.columns)


def erase_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """`lines` (with a column `line`) without the personal values of erased accounts, in old and new row images.

    Everything else in a line stays as it was. Lines that are no complete JSON are
    searched for an account number.
    """
    image = f"struct<{USERS.key}:bigint>"
    envelope = F.from_json("line", f"before {image}, after {image}, ts_ms bigint")
    number = F.regexp_extract("line", rf'"{USERS.key}"\s*:\s*(\d{{1,18}})', 1)
    key = F.coalesce(*[envelope[side][USERS.key] for side in ("after", "before")], number.try_cast("bigint"))
    joined = lines.withColumns({"_key": key, "_ts": envelope["ts_ms"]}).join(erased, F.col("_key") == F.col("erased_id"), "left")
    blank = F.regexp_replace("line", _FIELD, '"$1":null')
    return joined.withColumn("line", F.when(_erased(F.col("_ts"), F.lit(False)), blank).otherwise(F.col("line"))).select(*lines.columns)
