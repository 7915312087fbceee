"""Whitening of embeddings: uncorrelated directions of unit spread, from exact integer sums.

Vectors are laid on a grid of whole numbers. For every pair of dimensions the spread of
their sum is aggregated; as Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), differences of
these spreads give every covariance. All sums are whole numbers of any size, so the
matrix that goes into the eigenvalue decomposition has no rounding error.

Values are centred at the whole number next to their mean before they are squared, which
keeps them small at any table size; what is left of the mean is taken out exactly afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.tables import stored

# Directions with a smaller share of the largest spread count as flat: they can't be scaled to one.
FLAT = 1e-10
# Whole numbers travel as four digits to this base, so that Spark can add them without overflow.
_DIGIT = 1 << 40
_DIGITS = ["d0", "d1", "d2", "d3"]
_TOTALS = "size int, a int, b int, " + ", ".join(f"{d} bigint" for d in _DIGITS)


@dataclass
class Whitening:
    """What whitens vectors of one length: their means as whole number and rest, and scaled directions."""

    rows: int
    middle: np.ndarray
    rest: np.ndarray  # sum of the distances to `middle`; divided by `rows`, the rest of the mean
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one row each."""
        return ((grid - self.middle) - self.rest.astype(float) / self.rows) @ self.directions

    def deviations(self, grid: np.ndarray) -> list[int]:
        """The squared length of rows * vector - sum of all vectors, exactly."""
        apart, n = _exact(grid - self.middle, len(self.rest) * self.rows), self.rows
        squares, mixed = (apart * apart).sum(axis=1), (apart * self.rest.astype(apart.dtype)).sum(axis=1)
        fixed = sum(int(r) ** 2 for r in self.rest)
        return [n * n * int(s) - 2 * n * int(m) + fixed for s, m in zip(squares, mixed)]


def on_grid(vector: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """`vector` as whole numbers of 1 / `steps`, counted from -`origin`; numbers beyond 2**62 steps count as that."""
    bound = float(1 << 62)
    step = lambda x: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), x * steps))).cast("bigint") + F.lit(origin)
    return F.transform(vector.cast("array<double>"), step)


def _exact(values: np.ndarray, times: int) -> np.ndarray:
    """`values`, as Python numbers if `times` their squares (doubled first) could overflow 64 bits."""
    largest = max(abs(int(values.max())), abs(int(values.min()))) if values.size else 0
    return values if 4 * max(1, largest) ** 2 * max(1, times) < 1 << 63 else values.astype(object)


def _by_size(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and vectors (one a row), for each length that occurs; empty vectors are left out."""
    sizes = np.asarray(vectors.value_lengths())
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        part = vectors if len(rows) == len(vectors) else vectors.take(pa.array(rows))
        yield int(size), rows, part.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def _totals(fit: DataFrame, measure) -> dict[int, dict[tuple[int, int], int]]:
    """Exact totals of `measure` over `fit`, by vector length and place.

    `measure` maps the length and a matrix of vectors to a square matrix of sums, or to one row. What reaches the driver
    depends on the length of the vectors only.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, grid in _by_size(batch["grid"]):
                sums[size] = sums.get(size, 0) + measure(size, grid).astype(object)
        for size, found in sums.items():
            a, b = np.indices(found.shape).reshape(2, -1)
            digits = [[(int(v) >> 40 * k) % _DIGIT if k < 3 else int(v) >> 120 for v in found.flat] for k in range(4)]
            columns = [np.full(len(a), size), a, b]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c.astype(np.int32)) for c in columns], *[pa.array(d, pa.int64()) for d in digits]],
                names=["size", "a", "b", *_DIGITS],
            )

    added = fit.mapInArrow(task, _TOTALS).groupBy("size", "a", "b").agg(*[F.sum(d).alias(d) for d in _DIGITS])
    out: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
    for r in added.collect():
        out[r["size"]][r["a"], r["b"]] = sum(r[d] << 40 * k for k, d in enumerate(_DIGITS))
    return out


def _matrix(found: dict[tuple[int, int], int]) -> np.ndarray:
    out = np.zeros(tuple(np.max(list(found), axis=0) + 1), dtype=object)
    for place, value in found.items():
        out[place] = value
    return out


def _spreads_of_sums(grid: np.ndarray) -> np.ndarray:
    """Sums of the squares of column a plus column b, for every a <= b."""
    grid = _exact(grid, len(grid))
    out = np.zeros((grid.shape[1],) * 2, dtype=object)
    for a in range(grid.shape[1]):
        out[a, a:] = ((grid[:, a, None] + grid[:, a:]) ** 2).sum(axis=0)
    return out


def learn_whitening(fit: DataFrame, components: int = 16) -> dict[int, Whitening]:
    """A whitening for each vector length in `fit`, a stored table of distinct `grid` vectors.

    Keeps the `components` directions of largest spread, fewer if the rest is flat.
    """
    ones = lambda size, grid: np.append(_exact(grid, len(grid)).sum(axis=0), len(grid))[None, :]
    means = {size: _matrix(found)[0] for size, found in _totals(fit, ones).items()}
    middles = {size: np.array([(2 * s + m[-1]) // (2 * m[-1]) for s in m[:-1]], dtype=np.int64) for size, m in means.items()}
    models = {}
    for size, found in _totals(fit, lambda size, grid: _spreads_of_sums(grid - middles[size])).items():
        n, sums = int(means[size][-1]), _matrix(found)
        rest = means[size][:-1] - n * middles[size].astype(object)
        # n * n times the variance of every a + b; that of a + a is four times the variance of a.
        spread = n * np.triu(sums) - np.triu(np.add.outer(rest, rest) ** 2)
        own = np.diag(spread) // 4
        shared = (spread - np.add.outer(own, own)) // 2
        covariance = np.array([[shared[min(a, b), max(a, b)] / n**2 for b in range(size)] for a in range(size)])
        values, vectors = np.linalg.eigh(covariance)
        top = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > FLAT * values.max()]
        share = values[top] / np.trace(covariance) if top else np.zeros(0)
        models[size] = Whitening(n, middles[size], rest, vectors[:, top] / np.sqrt(values[top]), share)
    _check_identity(fit, models)
    return models


def _check_identity(fit: DataFrame, models: dict[int, Whitening]) -> None:
    """Measure, over the whitened vectors themselves, how far their covariance is from the identity."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, grid in _by_size(batch["grid"]):
                white = models[size].apply(grid)
                products = white.T @ white
                a, b = np.indices(products.shape, dtype=np.int32).reshape(2, -1)
                columns = [np.full(len(a), size, dtype=np.int32), a, b, products.reshape(-1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "a", "b", "total"])

    products = fit.mapInArrow(task, "size int, a int, b int, total double").groupBy("size", "a", "b")
    for r in products.agg(F.sum("total").alias("total")).collect():
        model = models[r["size"]]
        model.identity_error = max(model.identity_error, abs(r["total"] / model.rows - (r["a"] == r["b"])))


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Every vector along the main directions of all distinct vectors, each scaled to a variance of one.

    Returns one row per usable row of `table`: `id_col`, rows (distinct vectors learned from),
    deviation (squared length of rows * vector - sum of the distinct vectors, on the grid),
    whitened and explained (one number per direction, the latter its share of the
    total variance) and identity_error. Vectors that are null or hold nulls or
    non-finite numbers are left out; null ids and repeated rows stay. Vectors of another length are
    whitened among themselves. Without any spread the arrays are empty.
    """
    numbers = F.col(vector_col).cast("array<double>")
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(fine).select(F.col(id_col).alias("id"), on_grid(numbers).alias("grid"))
    models = learn_whitening(stored(rows.select("grid").distinct(), "whitening"), components)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, places, grid in _by_size(batch["grid"]):
                model, n = models[size], len(grid)
                lists = [list(model.apply(grid)), [model.explained] * n]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(places)),
                        pa.array([model.rows] * n, pa.int64()),
                        pa.array([str(d) for d in model.deviations(grid)], pa.string()),
                        *[pa.array(x, pa.list_(pa.float64())) for x in lists],
                        pa.array([model.identity_error] * n),
                    ],
                    names=schema.names,
                )

    more = "rows bigint, deviation string, whitened array<double>, explained array<double>, identity_error double"
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(more).fields])
    found = rows.mapInArrow(task, schema).withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))
    return found.withColumnRenamed("id", id_col)
