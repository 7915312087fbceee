"""Intermediate tables that several steps read, and places within large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.workspace import new_work_dir


LARGE_GROUPS = 1000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared work folder and read back, so that it is computed once and survives lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_hash(*cols: Column | str) -> Column:
    """A number in [0, 1) that depends only on the values of `cols`."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def place_in_group(df: DataFrame, group: list[str], order: str, ties: list[str], name: str = "place") -> DataFrame:
    """Number the rows of each group from 0, in the order of `order` (a number in [0, 1)) and `ties`.

    No group is gathered in one task: a group of n rows is cut along `order` into
    about sqrt(n) cells, rows are numbered inside their cell, and the sizes of the
    cells before it are added. `order` should spread the rows evenly. Null is a
    group like any other. `df` is read twice, so it should be a stored table.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    celled = _attach(df, sizes, group).withColumn("_cell", F.floor(F.col(order) * F.ceil(F.sqrt("_rows")))).drop("_rows")
    cells = celled.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_in_cell"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(*group, "_cell", F.coalesce(F.sum("_in_cell").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_cell").orderBy(order, *ties)
    numbered = celled.withColumn("_inside", F.row_number().over(inside) - 1)
    place = (F.col("_start") + F.col("_inside")).cast("bigint")
    return _attach(numbered, starts, [*group, "_cell"]).withColumn(name, place).select(*df.columns, name)


def join_groups(df: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """The rows of `df` with the columns of their group, for groups whose `size` adds up to `total` rows at most.

    Rows of groups above a thousandth of the total stay where they are and meet their group
    by broadcast; there can be no more than a thousand of these. The number of other groups grows with
    the data, so they are never broadcast. `df` is read twice.
    """
    large = F.col(size) * LARGE_GROUPS > total
    broad = F.broadcast(groups.where(large))
    rest = df.join(broad.select(key), key, "left_anti").join(groups.where(~large).hint("merge"), key)
    return df.join(broad, key).unionByName(rest)


def _attach(df: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """`df` with the columns of `values`, which has one row for each value of `keys`; null keys match null."""
    other = values.withColumnsRenamed({k: f"_of{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys]
    return df.join(other, same).drop(*[f"_of{k}" for k in keys])
