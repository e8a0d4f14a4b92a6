"""Find the vectors with the greatest inner product by multiprobe p-stable hashing.

A hash function projects a vector on a random normal direction and cuts that line into cells; a
bucket holds the vectors that share the cells of all functions of a table. A query visits its own
bucket first, then those where the cells it lies closest to the border of are swapped for the next ones,
in the order of how likely they hold a near vector. Several tables are searched, and every vector
met in any of them is compared exactly.

Near by inner product is made near by distance with one more entry, which gives all vectors the same
length. How many functions and how many visits it takes is tried on a bounded sample of the rows;
the index holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.batches import stored
from metricwatch.llm.vectors import matrix, usable
from metricwatch.session import read_table

NEAREST = 20
TABLES = 2
BUCKET_ROWS = 512  # rows that a bucket should hold, and tasks keep in memory at once
SAMPLE_ROWS, SAMPLE_QUERIES = 8192, 256
RECALL = 0.96  # of the nearest in the sample that the visits must find
MOST_VISITS = 1024  # in each table; where they don't suffice, fewer functions make larger buckets
FOUND_AT_ONCE = 1 << 21  # candidates that a task gathers before it drops all but the best
CELL_WIDTH = 4.0  # in deviations of the projected sample
QUERY_EVERY = 20


class Tables(NamedTuple):
    """Directions, offsets and cell widths of the functions of each table, and the visits in each."""
    directions: np.ndarray
    offsets: np.ndarray
    widths: np.ndarray
    longest: float
    visits: int

    def places(self, vectors: np.ndarray, table: int, rows: bool) -> np.ndarray:
        """Where vectors lie on the line of each function, in cells."""
        size = np.square(vectors).sum(axis=1)
        last = np.sqrt(np.maximum(self.longest ** 2 - size, 0)) if rows else np.zeros(len(vectors))
        line = np.column_stack([vectors, last]) @ self.directions[table]
        return (line + self.offsets[table]) / self.widths[table]


def bucket_of(cells: np.ndarray) -> np.ndarray:
    """One number for the cells of a bucket; three bits tell cells of one function apart."""
    key = np.zeros(cells.shape[:-1], np.int64)
    for m in range(cells.shape[-1]):
        key = key * 8 + (cells[..., m].astype(np.int64) & 7)
    return key


def probes(places: np.ndarray, visits: int) -> np.ndarray:
    """The cells of the ``visits`` most promising buckets of each query, best first.

    A bucket is the less likely the further the query is from the borders between, which adds up
    over the functions. So the best choices for the first functions hold all that can go on.
    """
    cell = np.floor(places)
    cost, chosen = np.zeros((len(places), 1)), np.empty((len(places), 1, 0))
    for m in range(places.shape[1]):
        below = places[:, m] - cell[:, m]
        step = np.stack([0 * below, below ** 2, (1 - below) ** 2], axis=1)
        total = (cost[:, :, None] + step[:, None, :]).reshape(len(places), -1)
        best = np.argsort(total, axis=1, kind="stable")[:, :visits]
        cost = np.take_along_axis(total, best, axis=1)
        move = np.array([0, -1, 1])[best % 3] + cell[:, m, None]
        chosen = np.concatenate([np.take_along_axis(chosen, best[:, :, None] // 3, axis=1), move[:, :, None]], axis=2)
    return chosen


def fit(sample: np.ndarray, longest: float, rows: int, nearest: int) -> Tables:
    """Choose functions and visits so that the sample's nearest vectors are found.

    ``rows`` is the size of the whole index. In the sample the nearest are further away than among
    all rows, so the visits it needs are enough there.
    """
    random = np.random.default_rng(0)
    queries = sample[:SAMPLE_QUERIES]
    score = queries @ sample.T
    score[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    near = np.argsort(-score, axis=1)[:, :min(nearest, len(sample) - 1)]
    for functions in range(int(np.clip(np.ceil(np.log2(max(rows, 1) / BUCKET_ROWS)), 0, 20)), -1, -1):
        directions = random.normal(size=(TABLES, sample.shape[1] + 1, functions))
        plain = Tables(directions, np.zeros((TABLES, functions)), np.ones((TABLES, functions)), longest, 1)
        lines = [plain.places(sample, t, rows=True) for t in range(TABLES)]
        made = plain._replace(offsets=np.array([-np.median(x, axis=0) for x in lines]),
                              widths=np.array([CELL_WIDTH * x.std(axis=0) + 1e-9 for x in lines]))
        most = min(MOST_VISITS, 3 ** functions)
        visit = np.full(near.shape, most)
        for t in range(TABLES):
            held = bucket_of(np.floor(made.places(sample, t, rows=True)))[near]
            order = bucket_of(probes(made.places(queries, t, rows=False), most))
            for n, row in enumerate(order):
                by_key = np.argsort(row, kind="stable")
                at = np.minimum(np.searchsorted(row[by_key], held[n]), len(row) - 1)
                visit[n] = np.minimum(visit[n], np.where(row[by_key][at] == held[n], by_key[at], most))
        visits = 1 + int(np.quantile(visit, RECALL, method="higher")) if visit.size else 1
        if visits <= most:
            return made._replace(visits=visits)
    raise AssertionError("without functions one bucket holds all rows")


def in_buckets(vectors: DataFrame, tables: Tables, rows: bool) -> DataFrame:
    """(bucket, id, embedding): rows once for each table, queries once for each visit."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data = matrix(part.column(1))
                for t in range(TABLES):
                    places = tables.places(data, t, rows)
                    cells = np.floor(places)[:, None] if rows else probes(places, tables.visits)
                    keys = bucket_of(cells) * TABLES + t
                    out = part.take(pa.array(np.repeat(np.arange(len(keys)), keys.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *out.columns],
                                                     names=["bucket", "id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("id", "embedding").mapInArrow(place, f"bucket long, id long, embedding {kind}")


def best_of(queries: np.ndarray, rows: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and inner product of the ``nearest`` rows of each query, with all that tie with the last."""
    score = queries @ rows.T
    if len(rows) > nearest:
        last = -np.partition(-score, nearest - 1, axis=1)[:, nearest - 1:nearest]
        query, row = np.nonzero(score >= last - 1e-12 * np.abs(last))
    else:
        query, row = (x.ravel() for x in np.indices(score.shape))
    return query, row, np.einsum("ij,ij->i", queries[query], rows[row])


def leading(found: list[tuple], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the gathered (query, id, score) columns, the ``most`` best rows of each query."""
    query, row, score = map(np.concatenate, zip(*found))
    order = np.lexsort((row, -score, query))
    ordered = query[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    order = order[place < most]
    return query[order], row[order], score[order]


def compare(visits: DataFrame, rows: DataFrame, nearest: int) -> DataFrame:
    """(query, id, score): the nearest rows that each task finds for a query in the buckets it holds.

    A row met in several tables may come from each, so a task keeps ``TABLES`` times ``nearest``. Buckets with more rows than a task should hold are dealt out in parts, each met by all visitors.
    """
    parts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / (4 * BUCKET_ROWS)).cast("int").alias("parts"))
    large = parts.where("parts > 1")
    count = F.coalesce("parts", F.lit(1))
    held = rows.join(large, "bucket", "left").select(
        "bucket", F.pmod(F.xxhash64("id"), count).cast("int").alias("part"), F.lit(0).alias("visitor"), "id", "embedding")
    come = visits.join(large, "bucket", "left").select(
        "bucket", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"), F.lit(1).alias("visitor"), "id", "embedding")

    def sent(columns: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        here, ids, data = None, [], []  # the rows of one part of a bucket; its visitors follow them
        for batch in batches:
            key = np.stack([batch.column(k).to_numpy() for k in range(3)])
            starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)][:batch.num_rows])
            for at, end in zip(starts, [*starts[1:], batch.num_rows]):
                bucket, part, visitor = key[:, at].tolist()
                own, vectors = (batch.column(k).slice(at, end - at) for k in (3, 4))
                if not visitor:
                    if here != (bucket, part):
                        here, ids, data = (bucket, part), [], []
                    ids.append(own.to_numpy())
                    data.append(matrix(vectors))
                elif here == (bucket, part):
                    ids, data = [np.concatenate(ids)], [np.concatenate(data)]
                    for first in range(0, end - at, 1024):
                        query, row, score = best_of(matrix(vectors.slice(first, 1024)), data[0], nearest)
                        found.append((own.slice(first, 1024).to_numpy()[query], ids[0][row], score))
                        size += len(query)
                        if size > FOUND_AT_ONCE:
                            found = [leading(found, TABLES * nearest)]
                            size = len(found[0][0])
                            if size > FOUND_AT_ONCE // 2:
                                yield sent(found[0])
                                found, size = [], 0
        if found:
            yield sent(leading(found, TABLES * nearest))

    return (held.unionByName(come).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "visitor")
            .mapInArrow(search, "query long, id long, score double"))


def first_by(df: DataFrame, keys: list, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank``; tasks drop the others before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of the ``nearest`` rows of ``vectors`` for each query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds rows with its own id. Nearest means the
    greatest inner product, ties go to the smaller vec_id. Null and zero vectors and those with null
    or non-finite entries take no part, rows and queries without an id neither. Equal rows are compared
    once. A query that meets too few rows in its buckets is compared with all of them.
    """
    spark = vectors.sparkSession
    fit_for = lambda df: usable(df).where(F.col("vec_id").isNotNull()
                                          & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "embedding")
    # Of equal rows only the first few ids can be found; a query's own id may be one of them.
    kept = first_by(fit_for(vectors), ["embedding"], ["vec_id"], nearest + 1)
    same = stored(kept.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.collect_set("vec_id").alias("ids")))
    rows = same.select("id", "embedding")
    asked = stored(fit_for(queries).select(F.col("vec_id").alias("id"), "embedding"))
    size, longest = rows.agg(F.count("*"), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x))).first()
    if not size or asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    tables = fit(matrix(sample.column(0).combine_chunks()), float(np.sqrt(longest)), size, nearest)

    def ranked(found: DataFrame) -> DataFrame:
        order = [F.desc("score"), "id"]
        found = first_by(found, ["query"], order, TABLES * (nearest + 1))
        best = first_by(found.groupBy("query", "id").agg(F.max("score").alias("score")), ["query"], order, nearest + 1)
        each = (best.drop("rank").join(same.select("id", "ids"), "id")
                .select("query", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query"))
        return first_by(each, ["query"], [F.desc("score"), "vec_id"], nearest).select(
            F.col("query").alias("query_id"), "rank", "vec_id", "score")

    found = stored(ranked(compare(in_buckets(asked, tables, rows=False), in_buckets(rows, tables, rows=True), nearest + 1)))
    full = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    everywhere = tables._replace(directions=tables.directions[:, :, :0], offsets=tables.offsets[:, :0],
                                 widths=tables.widths[:, :0], visits=1)
    rest = ranked(compare(in_buckets(short, everywhere, rows=False), in_buckets(rows, everywhere, rows=True), nearest + 1))
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth row of ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
