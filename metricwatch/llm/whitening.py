"""Whiten embeddings by their principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows form a matrix X that stays in Spark. From a start direction v, products u = Xv and
Xᵀu in turn build orthonormal directions on both sides in which X is upper bidiagonal. The singular
values of that small matrix are those of X, and its singular vectors combine the directions into
components. Each step is one pass over the rows: a task multiplies its rows both ways and sends on
sums only. A left direction has an entry for every row, so it is never stored; the few
coefficients that make it from a row are, and each pass orthogonalises the new one against all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from metricwatch.llm.batches import stored
from metricwatch.llm.vectors import matrix, usable
from metricwatch.session import read_table

COMPONENTS = 8
ROWS_IN_BLOCK = 1024
SETTLED = 1e-14  # what may be missing from a component, against the greatest singular value
NOTHING = 1e-10  # a direction this much shorter than the greatest singular value is empty
GRID_STEPS, GRID_SHIFT = 1024, 100_000


class Whitening(NamedTuple):
    """Rows and their sums, the components as columns, the deviation along each and its share of the variance.

    ``error`` is the greatest difference between the covariance of the whitened rows and the identity.
    """
    rows: int
    totals: list
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.rows for total in self.totals])


def blocks_of(vectors: DataFrame) -> DataFrame:
    """The vectors of column ``embedding`` as stored blocks of doubles, quick to read many times."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_IN_BLOCK):
                data = matrix(batch.column(0).slice(at, ROWS_IN_BLOCK)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["block"])

    return stored(vectors.select("embedding").mapInArrow(pack, "block binary"))


def summed(blocks: DataFrame, mean: np.ndarray, sums_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``sums_of`` the centred rows, added up over all blocks; its length must not depend on them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = sums_of(np.frombuffer(block.as_buffer()).reshape(-1, len(mean)) - mean)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)],
                                             names=["place", "total"])

    found = blocks.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sorted(found.collect())])


def bidiagonalise(blocks: DataFrame, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right directions (columns) and the upper bidiagonal matrix of X in them.

    Stops once the ``wanted`` greatest singular values are settled. A single start direction finds
    only one component for each singular value, so as many steps again follow from a new one.
    """
    dim, random = len(mean), np.random.default_rng(0)
    right, left, back = (np.empty((dim, 0)) for _ in range(3))  # v, coefficients of u, Xᵀu
    diagonal, above = [], []

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    def anew() -> np.ndarray:
        v = orthogonal(random.normal(size=dim))
        return v / np.linalg.norm(v)

    v, beta, stop = anew(), 0.0, dim
    while True:
        step = v - beta * left[:, -1] if left.shape[1] else v
        every = np.column_stack([left, step])

        def both_ways(rows: np.ndarray) -> np.ndarray:
            u = rows @ every
            return np.concatenate([rows.T @ u[:, -1], u.T @ u[:, -1]])

        sums = summed(blocks, mean, both_ways)
        product, overlap, size = sums[:dim], sums[dim:-1], sums[-1]
        alpha = np.sqrt(max(size - overlap @ overlap, 0))
        greatest = max([alpha, *diagonal])
        if alpha > NOTHING * greatest:
            made, product = (step - left @ overlap) / alpha, (product - back @ overlap) / alpha
        else:
            alpha, made, product = 0.0, np.zeros(dim), np.zeros(dim)
        right, left, back = (np.column_stack(x) for x in ((right, v), (left, made), (back, product)))
        diagonal.append(alpha)
        small = np.diag(diagonal) + np.diag(above, 1)
        if len(diagonal) >= min(stop, dim):
            return right, small
        rest = orthogonal(product - alpha * v)
        beta = np.linalg.norm(rest)
        u, values, _ = np.linalg.svd(small)
        settled = len(values) >= wanted and (beta * np.abs(u[-1, :wanted]) <= SETTLED * values[0]).all()
        if settled and stop == dim:
            stop = 2 * len(diagonal)
        if settled or beta <= NOTHING * greatest:
            v, beta = anew(), 0.0
        else:
            v = rest / beta
        above.append(beta)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to all rows of column ``embedding``, equally long lists of finite numbers.

    Directions in which the rows do not vary cannot be whitened and are left out.
    """
    sums = (vectors.select(F.posexplode("embedding").alias("place", "x")).groupBy("place")
            .agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("place").collect())
    if not sums:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    n, totals = sums[0].n, [r.total for r in sums]
    mean, blocks = np.array([total / n for total in totals]), blocks_of(vectors)
    variance = summed(blocks, mean, lambda rows: np.array([np.square(rows).sum()]))[0]
    right, small = bidiagonalise(blocks, mean, min(components, len(mean)))
    _, values, turned = np.linalg.svd(small)
    keep = np.flatnonzero((values > 0) & (values > NOTHING * values[0]))[:components]
    found = Whitening(n, totals, right @ turned[keep].T, values[keep] / np.sqrt(n),
                      np.square(values[keep]) / (variance or 1))
    if not len(keep):
        return found

    def products(rows: np.ndarray) -> np.ndarray:
        white = rows @ found.components / found.deviations
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    second = summed(blocks, mean, products) / n
    k = len(keep)
    covariance = second[:k * k].reshape(k, k) - np.outer(second[k * k:], second[k * k:])
    return found._replace(error=float(np.abs(covariance - np.eye(k)).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """All columns of ``vectors`` and ``whitened``, the coordinates of ``embedding`` by component."""
    made = pa.field("whitened", pa.list_(pa.float64()))
    schema = to_arrow_schema(vectors.drop("whitened").schema).append(made)
    place = vectors.drop("whitened").columns.index("embedding")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = (matrix(batch.column(place)) - model.mean) @ model.components / model.deviations
                ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], schema=schema)

    return vectors.drop("whitened").mapInArrow(project, from_arrow_schema(schema))


def on_grid(vectors: DataFrame) -> DataFrame:
    """Vectors as whole numbers, so that their sums are exact whatever the order."""
    grid = lambda c: F.floor(c.cast("double") * GRID_STEPS) + F.lit(GRID_SHIFT)
    return vectors.select("vec_id", F.transform("embedding", grid).alias("embedding"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` along the leading components, one row each.

    ``deviation`` is the squared distance from the mean times the squared number of vectors, exact;
    it is null where it passes the range of a long.
    """
    grid = stored(on_grid(usable(read_table(spark, tables_dir, "embeddings"))))
    model = fit(grid)
    n = F.lit(model.rows).cast("long")
    off = F.zip_with("embedding", F.array(*map(F.lit, model.totals)).cast("array<long>"),
                     lambda x, total: F.try_subtract(F.try_multiply(x, n), total))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(grid, model).withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(model.error).alias("identity_error")))
