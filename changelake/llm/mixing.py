"""Mixing sources to target weights by exact subset-sum budgets.

Every source gets a budget of words. Whole passes over the source are taken as
often as they fit; the rest of the budget is filled by some of its documents.
Which ones is decided on counts alone: the documents of a source are counted by
exact length, a proportional share of every length is taken, and a bounded
knapsack over the spare documents meets the remaining budget to the word where
the lengths allow it. A seeded order then says which documents of each length
are taken, so equal inputs give equal mixes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import place_in_group, stored, unit_hash
from changelake.llm.words import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
KNAPSACK_WORDS = 1 << 16


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share `total` by weight; no source gets over `most` times its size, and the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(most * sizes[i] for i in range(len(sizes)) if i not in open_)
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        if not full:
            return [share * weights[i] if i in open_ else float(most * sizes[i]) for i in range(len(sizes))]
        open_ -= full
    return [float(most * s) for s in sizes]


def _knapsack(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take, at most `spare`, for the sum next to `budget`; of two equally near, the smaller.

    Taking nothing misses it by `budget`, so no sum beyond twice of it can be nearer.
    """
    limit = min(2 * budget, int(lengths @ spare))
    by = np.full(limit + 1, -1, dtype=np.int64)  # the length that first reached each sum
    copies = np.zeros(limit + 1, dtype=np.int64)
    reached = np.zeros(limit + 1, dtype=bool)
    reached[0] = True
    for i, length in enumerate(lengths):
        if budget <= limit and reached[budget]:
            break
        front = np.flatnonzero(reached)
        for n in range(1, int(spare[i]) + 1):
            front = front + length
            front = front[front <= limit]
            front = front[~reached[front]]
            if not len(front):
                break
            by[front], copies[front] = i, n
            reached[front] = True
    taken = np.zeros(len(lengths), dtype=np.int64)
    sums = np.flatnonzero(reached)
    rest = int(sums[np.argmin(np.abs(sums - budget))])
    while rest:
        i, n = by[rest], copies[rest]
        taken[i] += n
        rest -= int(n * lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, knapsack_words: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many documents of each length (ascending, positive) make up `budget` words.

    All but about `knapsack_words` of the budget is shared out in proportion, so
    the selection looks like the source; the knapsack fills the rest exactly, or
    to the nearest sum that the documents can make.
    """
    size = int(lengths @ counts)
    if budget >= size:
        return counts.copy()
    held = min(budget, knapsack_words)
    taken = np.array([int(n) * (budget - held) // size for n in counts], dtype=np.int64)
    rest = budget - int(taken @ lengths)
    for i in range(len(lengths) - 1, -1, -1):  # what rounding down left over, longest first
        if rest - held < lengths[-1]:
            break  # near enough; spare short documents help the knapsack
        more = min(int(counts[i] - taken[i]), (rest - held) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, rest)


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    words = group["size"].to_numpy() > 0
    part = group["part"].iloc[0]
    chosen = np.zeros(len(group), dtype=np.int64)
    if words.any():
        chosen[words] = fit_budget(group["size"].to_numpy()[words], group["rows"].to_numpy()[words], int(part))
    return pd.DataFrame({"rank": group["rank"], "size": group["size"], "chosen": chosen})


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document is taken so that the sources meet their weights.

    Sources in code-point order, null last, get `weights` in turn, repeating; together they
    are to make `share` times all words, none more than `most` times its own.

    Returns one row per row of `docs`: id, text_hash, source, size (words; 0 for a
    null text), source_size, target and copies (0 to `most`). Documents without
    words take the source's whole passes. Repeated rows are rows of their own. The
    driver sees one row per source, a task the distinct lengths of one source.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "sized-documents",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [int(s["words"]) for s in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    passes = [min(most, int(t // s)) if s else 0 for t, s in zip(targets, sizes)]
    parts = [max(0, round(t - p * s)) if p < most else 0 for t, p, s in zip(targets, passes, sizes)]
    plan = docs.sparkSession.createDataFrame(
        [(s["source"], i, *x) for i, (s, *x) in enumerate(zip(sources, sizes, targets, passes, parts))],
        "source string, rank int, source_size bigint, target double, passes int, part bigint",
    )
    planned = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    lengths = planned.groupBy("rank", "part", "size").agg(F.count(F.lit(1)).alias("rows"))
    chosen = lengths.groupBy("rank").applyInPandas(_fit_source, "rank int, size bigint, chosen bigint")
    ordered = planned.withColumn("order", unit_hash(F.lit(seed), "id", "text_hash"))
    placed = place_in_group(ordered, ["rank", "size"], "order", ["id", "text_hash"])
    return placed.join(chosen, ["rank", "size"]).select(
        "id",
        "text_hash",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("passes") + (F.col("place") < F.col("chosen")).cast("int")).alias("copies"),
    )


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` as often as `mix` (from `mix_sources` over the same rows) takes them.

    Rows that share id and text share their copies as evenly as whole copies allow. Null ids and texts are values like others.
    """
    same = ["id", "text_hash"]
    wanted = stored(mix.groupBy(*same).agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("rows")).where("all > 0"), "wanted")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{id_col}`").alias("own_id"),
        F.xxhash64(F.col(f"`{text_col}`")).alias("own_hash"),
    )

    def of(some: DataFrame) -> DataFrame:
        return rows.join(some, F.col("own_id").eqNullSafe(F.col("id")) & F.col("own_hash").eqNullSafe(F.col("text_hash")))

    # Only rows that occur again have to be told apart. They are few as a rule, and then found without a shuffle.
    again = stored(wanted.where("rows > 1"), "wanted-again")
    alike = stored(of(again).withColumn("own", F.monotonically_increasing_id()), "repeated-rows")
    placed = place_in_group(alike.withColumn("order", unit_hash("own")), same, "order", ["own"])
    share = F.floor(F.col("all") / F.col("rows")) + (F.col("place") < F.col("all") % F.col("rows")).cast("int")
    taken = of(wanted.where("rows = 1")).select("row", F.col("all").alias("copies")).unionByName(placed.select("row", share.alias("copies")))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")
