"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes that keep
angles well. Codes are cut into substrings of 16 bits and every substring is
indexed. Codes within a Hamming radius of R agree with the query up to R / m bits
in at least one of the m substrings, so probing the substrings' buckets at that
distance finds every one of them; they are ranked by their true cosine.

The radius is learned too: it covers almost all true neighbours inside the
sample. A sample is thinner than the table, so its neighbours are farther away and
the radius errs on the wide side. Queries meet the table in blocks, every row of
the table is indexed, and each block hands on only its k nearest per query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.tables import stored

SAMPLE_ROWS = 10_000
COVERED = 0.98
ROTATIONS = 2
_BITS_SET = np.array([bin(i).count("1") for i in range(1 << 16)], dtype=np.uint8)


@dataclass
class BinaryCodes:
    """A learned map from vectors to binary codes, and the Hamming radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each vector."""
        bits = np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)
        return np.pad(bits, ((0, 0), (0, bits.shape[1] % 2))).view(np.uint16)


def _rotate(centred: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """The rotation that brings `centred` close to the corners of a cube, from a random start."""
    size = centred.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, k: int, rotations: int = ROTATIONS) -> BinaryCodes:
    """Fit rotations and radius on unit vectors; each rotation adds as many bits as the vectors have numbers."""
    centre = sample.mean(axis=0)
    codes = BinaryCodes(centre, np.hstack([_rotate(sample - centre, seed) for seed in range(rotations)]))
    asked = sample[:500]
    likeness = asked @ sample.T
    np.fill_diagonal(likeness, -2)
    near = np.argsort(-likeness, axis=1)[:, : max(1, min(k, len(sample) - 1))]
    coded = codes.encode(sample)
    apart = _BITS_SET[coded[: len(asked), None] ^ coded[near]].sum(axis=2, dtype=np.int64)
    codes.radius = int(np.quantile(apart, COVERED, method="higher"))
    return codes


def _within(query: np.ndarray, index: list, codes: np.ndarray, radius: int) -> np.ndarray:
    """Rows of `codes` within `radius` bits of `query`, found through the substring buckets."""
    found = np.zeros(len(codes), dtype=bool)
    each = radius // codes.shape[1]
    for part, (values, bucket) in zip(query, index):
        found |= (_BITS_SET[values ^ part] <= each)[bucket]
    rows = np.flatnonzero(found)
    return rows[_BITS_SET[codes[rows] ^ query].sum(axis=1, dtype=np.int64) <= radius]


def _vectors(table: pa.Table) -> np.ndarray:
    if not table.num_rows:
        return np.zeros((0, 0))
    flat = table["vector"].combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def _search(queries: pa.Table, rows: pa.Table, codes: BinaryCodes, k: int) -> pa.Table:
    out: dict[str, list] = {"query_id": [], "id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        ids, vectors, asked = rows["id"].to_numpy(), _vectors(rows), _vectors(queries)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        coded = codes.encode(vectors / lengths[:, None])
        index = [np.unique(column, return_inverse=True) for column in coded.T]
        own = np.sqrt((asked * asked).sum(axis=1))
        for query_id, vector, length, code in zip(
            queries["id"].to_pylist(), asked, own, codes.encode(asked / own[:, None])
        ):
            near = _within(code, index, coded, codes.radius)
            if np.count_nonzero(ids[near] != query_id) < k:  # too lonely for the radius: look at the whole block
                near = np.arange(len(ids))
            near = near[ids[near] != query_id]
            # Summed row by row, so equal vectors get equal scores wherever they are.
            score = (vectors[near] * vector).sum(axis=1) / (lengths[near] * length)
            best = np.lexsort((ids[near], -score))[:k]
            out["query_id"] += [query_id] * len(best)
            out["id"] += ids[near][best].tolist()
            out["score"] += score[best].tolist()
    return pa.table(out, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    block_rows: int = 8192,
) -> DataFrame:
    """The `k` nearest rows by cosine for every row of `table` where `is_query` holds.

    Returns query_id, rank (from 1), the neighbour's id in `id_col`, and score, the cosine
    in double precision. Ties go to the smaller id; a row is no neighbour of rows with its own
    id. Null and zero vectors, vectors with null or non-finite numbers, vectors
    shorter or longer than most, and rows with a null id take no part. A table with
    fewer rows gives fewer neighbours, an empty one none.
    """
    numbers = F.col(vector_col).cast("array<double>")
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        numbers, lambda x: x != 0
    )
    rows = table.where(F.col(id_col).isNotNull() & fine).select(
        F.col(id_col).cast("bigint").alias("id"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = stored(rows.where(F.size("vector") == (size["size"] if size else 0)), "vectors")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    unit = _vectors(sample)
    unit = unit / np.sqrt((unit * unit).sum(axis=1))[:, None] if len(unit) else np.zeros((1, 16))
    search = partial(_search, codes=learn_codes(unit, k), k=k)
    blocks = -(-rows.count() // block_rows) or 1
    query_blocks = -(-rows.where("asks").count() // block_rows) or 1
    lists = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    queries = rows.where("asks").select("id", "vector", own(query_blocks).alias("asked"), lists(blocks).alias("block"))
    indexed = rows.select("id", "vector", lists(query_blocks).alias("asked"), own(blocks).alias("block"))
    found = (
        queries.groupBy("asked", "block")
        .cogroup(indexed.groupBy("asked", "block"))
        .applyInArrow(lambda a, b: search(a, b), "query_id bigint, id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
