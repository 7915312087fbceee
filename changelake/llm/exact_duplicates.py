"""Exact duplicates by skew-safe combining, with DataFrame functions only.

Copies are first combined inside each task, then per text and salt, then over the
salts, so no task ever holds more than one row per text, salt and earlier task.
Digests only route rows: at every stage texts are compared as a whole, so two
texts with one digest would stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import join_groups, stored

SALTS = 32
LARGE = 1000  # rows of one text that one task may take at the end


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _salt(row_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(SALTS))


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays for each row of `docs`: the one with the largest id among rows with an identical text.

    Returns one row per row of `docs`, dropped ones too: `id_col`, keep_id,
    group_size, kept, text_sha256 (lower-case hex of the UTF-8 text). A null text
    counts as empty. Null ids lose against any other; a group of null ids keeps
    them all, as does a repeated id. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "digest", _digest(F.col("text"))
    )
    # Most texts occur once. Only digests that occur again need their texts compared.
    counts = stored(
        texts.groupBy("digest", _salt("id").alias("salt"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("id"))
        .groupBy("digest")
        .agg(F.sum("rows").alias("rows"), F.max("id").alias("id")),
        "digests",
    )
    total = counts.agg(F.sum("rows")).first()[0] or 0
    again = counts.where("rows > 1").select("digest", "rows")
    shared = stored(join_groups(texts, again, "digest", "rows", total), "shared-texts")
    groups = (
        shared.groupBy("digest", "text", _salt("id").alias("salt"))
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("rows").alias("rows"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.first("rows").alias("rows"))
    )
    # The members of a large group meet a copy of its result for every salt.
    large = F.col("rows") > LARGE
    salts = F.when(large, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    results = groups.select("digest", "text", "keep_id", "group_size", F.explode(salts).alias("part"))
    parts = shared.select("id", "digest", "text", F.when(large, _salt("id")).otherwise(F.lit(0)).cast("int").alias("part"))
    members = parts.join(results, ["digest", "text", "part"]).select("id", "keep_id", "group_size", "digest")
    single = counts.where("rows = 1").select("id", F.col("id").alias("keep_id"), F.col("rows").alias("group_size"), "digest")
    every = single.union(members)
    return every.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row for each text, the one with the largest id, all its columns unchanged.

    Exactly one row of each group stays, also when ids are null or repeated (then
    the other columns decide, the same way in every run). A null text counts as
    empty. Columns may have any name and any type but map.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    row_id = F.col("row").getField(id_col)
    # Nulls sort first, so a row with an id wins over one without.
    best = F.max_by("row", F.struct(row_id.alias("id"), F.xxhash64("row").alias("other"))).alias("row")
    salted = rows.groupBy(_digest(text).alias("digest"), text.alias("text"), _salt(row_id).alias("salt")).agg(best)
    return salted.groupBy("digest", "text").agg(best).select("row.*")
