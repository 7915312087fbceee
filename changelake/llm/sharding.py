"""Balanced label propagation: shards of equal size that keep linked documents together.

Documents with the same link value (here: equal texts) are neighbours. Each
starts in a shard of its own choosing; in every round it asks to move to the
shard where most of its neighbours are, and each shard lets in only as many as
its quota leaves room for. Who was refused asks for a shard with room next. Small groups are let in as a whole, groups that are
large against a shard piece by piece. At the end, what a shard holds above its
quota moves to shards below theirs, unlinked documents first and small groups as a
whole, which evens out the counts and cuts few links.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import join_groups, place_in_group, stored, unit_hash


# Linked documents up to this many move together.
WHOLE = 1000


def _whole(quota: int) -> Column:
    """Whether a group is small enough to move as a whole."""
    return F.col("members") <= max(1, min(WHOLE, quota // 20))


def _draw(seed: int, quota: int) -> Column:
    """A random number for each row, the same for all rows of a group that moves as a whole."""
    return F.when(_whole(quota), unit_hash(F.lit(seed), "link")).otherwise(unit_hash(F.lit(seed), "link", "id", "salt"))


def _pick(values: list, index: Column) -> Column:
    """values[index], for lists with one entry per shard."""
    return F.get(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def _per_shard(df: DataFrame, column: str, shards: int) -> list[int]:
    """Rows for each value of `column`, a shard."""
    found = {r[column]: r["rows"] for r in df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, shards: int, quota: int, rounds: int) -> DataFrame:
    """Move rows (id, link, members, shard, ...) towards the shards of rows with the same link, `quota` rows a shard."""
    total, full = linked.count(), [False] * shards
    for n in range(rounds):
        closed = _pick(full, F.col("shard"))
        votes = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("rows"), F.first("members").alias("members"))
        # A full shard gets votes only from groups that lie there as a whole.
        votes = votes.withColumn("able", ~closed | (F.col("rows") == F.col("members")))
        best = F.max(F.struct("able", "rows", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best")
        homes = votes.groupBy("link").agg(best, F.first("members").alias("group_rows"))
        free = [s for s in range(shards) if not full[s]] or list(range(shards))
        other = _pick(free, F.pmod(F.xxhash64("link", F.lit(n)), F.lit(len(free))))
        homes = homes.select("link", "group_rows", F.when(F.col("best.able"), F.col("best.shard")).otherwise(other).alias("home"))
        # What a large group already has in a full shard stays there.
        home = F.when(closed & ~_whole(quota), F.col("shard")).otherwise(F.col("home"))
        wishes = stored(join_groups(linked, homes, "link", "group_rows", total).drop("group_rows").withColumn("home", home), "shard-wishes")
        # Those who ask to leave make room; if they are refused, the next round has less.
        staying = _per_shard(wishes.where("home = shard"), "shard", shards)
        asking = _per_shard(wishes.where("home != shard"), "home", shards)
        room = [max(0, quota - h) / a if a else 0.0 for h, a in zip(staying, asking)]
        full = [h + a >= quota for h, a in zip(staying, asking)]
        moves = (F.col("home") != F.col("shard")) & (_draw(n, quota) < _pick(room, F.col("home")))
        linked = wishes.withColumn("shard", F.when(moves, F.col("home")).otherwise(F.col("shard"))).drop("home")
    return linked


def balanced_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 40, rounds: int = 4
) -> DataFrame:
    """Deal documents to shards 0 to `shards` - 1, equal texts together where counts allow.

    Shard counts differ by one at most. Returns one row per row of `docs`:
    `id_col`, size (UTF-8 bytes of the text plus 16), text_crc32, linked (whether
    its text occurs again), shard and slot (its place in the shard, from 0 without
    gaps). Null texts count as empty. Rows with null or repeated ids are rows of
    their own. The driver sees one count per shard.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 16).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
            # Tells rows with equal ids apart where ids are null or repeated.
            F.monotonically_increasing_id().alias("salt"),
        ),
        "shard-rows",
    )
    first = F.floor(unit_hash("id", "link") * shards).cast("int")
    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("members"))
    total = rows.count()
    known = stored(join_groups(rows, groups, "link", "members", total).withColumn("shard", first), "linked-rows")
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = propagate(known.where("members > 1"), shards, total // shards, rounds)
    dealt = stored(
        known.where("members = 1").withColumn("linked", F.lit(False))
        .unionByName(linked.withColumn("linked", F.lit(True)))
        .withColumn("order", _draw(-1, total // shards)),
        "dealt-rows",
    )
    firm, held = _per_shard(dealt.where("linked"), "shard", shards), _per_shard(dealt, "shard", shards)
    placed = place_in_group(dealt, ["shard", "linked"], "order", ["link", "id", "salt"])
    place = F.col("place") + F.when(F.col("linked"), 0).otherwise(_pick(firm, F.col("shard")))
    # Rows above a shard's quota queue up, shard by shard, for the free places of the others.
    over = [0, *accumulate(max(0, h - q) for h, q in zip(held, quotas))]
    free = [0, *accumulate(max(0, q - h) for h, q in zip(held, quotas))]
    queued = F.col("place") - _pick(quotas, F.col("shard")) + _pick(over, F.col("shard"))
    to = F.size(F.filter(F.array(*[F.lit(x) for x in free[1:]]), lambda x: x <= F.col("queued")))
    return (
        placed.withColumn("place", place)
        .withColumn("queued", queued)
        .withColumn("stays", F.col("place") < _pick(quotas, F.col("shard")))
        .withColumn("to", F.when(F.col("stays"), F.col("shard")).otherwise(to))
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            "linked",
            F.col("to").alias("shard"),
            F.when(F.col("stays"), F.col("place"))
            .otherwise(F.col("queued") - _pick(free, F.col("to")) + _pick(held, F.col("to")))
            .alias("slot"),
        )
    )
