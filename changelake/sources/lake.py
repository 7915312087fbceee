"""The change lake: JSON-lines objects named ``raw/<table>/dt=YYYY-MM-DD/<flush time>.jsonl``.

An object table has one row per object (``object_name``, ``content``, ...). Lines
are produced with ``posexplode`` so each object is split inside the task that
reads it; nothing is shuffled here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.text import strip_ws
from changelake.specs import TABLE_NAMES

_PREFIX = r"^raw/([^/]+)/"

# Values that hold line breaks themselves lie in files with this ending, with this text between them.
BROKEN_LINES = ".jsonseq"
VALUE_BREAK = "\n\x1e\n"


def table_of_object(object_name: Column | str = "object_name") -> Column:
    """Shop table an object belongs to (exact `raw/<table>/` prefix), else null."""
    name = F.regexp_extract(F.col(object_name) if isinstance(object_name, str) else object_name, _PREFIX, 1)
    return F.when(name.isin(*TABLE_NAMES), name)


def shop_objects(objects: DataFrame) -> DataFrame:
    """Objects of the five shop tables, with their table name."""
    return objects.withColumn("table_name", table_of_object()).where(F.col("table_name").isNotNull())


def object_day(object_name: Column | str = "object_name") -> Column:
    """Date of an object's `dt=` folder; null, not an error, for a name without a valid one."""
    return F.try_to_date(F.regexp_extract(object_name, r"/dt=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")


def content_lines() -> Column:
    """The lines of an object's content, blank ones included."""
    broken = F.col("object_name").endswith(BROKEN_LINES)
    return F.when(broken, F.split("content", VALUE_BREAK, -1)).otherwise(F.split("content", "\n", -1))


def object_lines(objects: DataFrame, *extra: str) -> DataFrame:
    """Every line of every object: table_name, object_name, line_no (from 1), raw line, plus `extra` columns."""
    return shop_objects(objects).select(
        "table_name",
        "object_name",
        *extra,
        F.posexplode(content_lines()).alias("pos", "raw_line"),
    ).select(
        "table_name",
        "object_name",
        *extra,
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "raw_line",
    )


def lake_scan(objects: DataFrame) -> DataFrame:
    """Non-blank trimmed lines of the shop tables' objects, not parsed.

    Columns: table_name, object_name, dt (date of the `dt=` folder), line_no, line.
    Lines are numbered counting blank ones; re-uploaded copies appear under each name.
    """
    lines = object_lines(objects).withColumn("line", strip_ws("raw_line")).where(F.length("line") > 0)
    return lines.select(
        "table_name",
        "object_name",
        object_day().alias("dt"),
        "line_no",
        "line",
    )


def pending_objects(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Shop-table objects whose exact name is not in the ledger yet.

    Columns: object_name, table_name, uploaded_at, size_bytes. The ledger only
    contributes names (a left anti join), so names that no longer exist are ignored.
    """
    return shop_objects(objects).join(ledger.select("object_name"), "object_name", "left_anti").select(
        "object_name", "table_name", "uploaded_at", "size_bytes"
    )
