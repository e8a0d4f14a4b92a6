"""Whitening against a plain eigendecomposition, nearest vectors against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from metricwatch.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, odd=()):
    rows = [(n, None if v is None else [None if x is None else float(x) for x in v], 0) for n, v in [*enumerate(vectors), *odd]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def stored_table(spark, folder, df):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{folder}"
    df.write.mode("overwrite").parquet(f"{path}/embeddings.parquet")
    return path


UNFIT = [(900, None), (901, [None, 1, 2, 3, 4, 5]), (902, [float("nan")] * 6), (903, [float("inf"), 0, 0, 0, 0, 0]), (904, []),
         (905, [1.0, 2.0])]


@pytest.mark.parametrize("spread", [(9, 5, 3, 2, 1, 0.5), (2, 2, 2, 2, 2, 2), (4, 3, 0, 0, 0, 0)])
def test_whitening_equals_an_eigendecomposition(spark, spread):
    vectors = np.random.default_rng(1).normal(size=(300, 6)) * spread + 7
    folder = stored_table(spark, "whitening", table(spark, vectors, UNFIT))
    rows = whitening.whitened_embeddings(spark, folder).toPandas()
    x = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1], axes[:, ::-1]
    kept = int((values > 1e-6).sum())
    white = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert white.shape == (300, kept) and list(white.index) == list(range(300))
    want = centred @ axes[:, :kept] / np.sqrt(values[:kept])
    assert np.abs(white.to_numpy() * np.sign((white.to_numpy() * want).sum(axis=0)) - want).max() < 1e-9
    assert rows.groupby("component").explained.first().to_numpy() == pytest.approx(values[:kept] / values.sum())
    deviation = np.square(300 * x - x.sum(axis=0)).sum(axis=1)
    assert (rows.groupby("vec_id").deviation.first().to_numpy() == deviation).all()
    assert rows.identity_error.max() < 1e-9 and set(rows.n) == {300}


def test_equal_deviations_all_get_a_component(spark):
    corners = [sign * np.eye(5)[k] for k in range(5) for sign in (1, -1)]
    df = table(spark, corners)
    model = whitening.fit(df, 5)
    assert model.deviations == pytest.approx([np.sqrt(0.2)] * 5) and model.error < 1e-12
    assert np.abs(model.components.T @ model.components - np.eye(5)).max() < 1e-12


def test_long_vectors_need_few_passes(spark, monkeypatch):
    passes, once = [], whitening.summed
    monkeypatch.setattr(whitening, "summed", lambda *args: passes.append(1) or once(*args))
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 4)) * [900, 300, 90, 30] @ np.linalg.qr(rng.normal(size=(60, 4)))[0].T
    model = whitening.fit(spark.createDataFrame([(v.tolist(),) for v in vectors], "embedding array<double>"), 4)
    assert model.error < 1e-9 and len(passes) < 20


def test_whitening_without_rows_or_variation(spark):
    for vectors in ([], [[1, 2, 3]], [[1, 2, 3]] * 4):
        folder = stored_table(spark, f"flat-{len(vectors)}", table(spark, vectors))
        assert whitening.whitened_embeddings(spark, folder).collect() == []


def plain_search(vectors: dict, queries: dict, nearest: int) -> set:
    out = set()
    for q, v in queries.items():
        scores = sorted((-float(np.dot(v, x)), n) for n, x in vectors.items() if n != q)[:nearest]
        out |= {(q, rank, n, -score) for rank, (score, n) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("bucket_rows", [512, 4])
def test_nearest_vectors_with_ties_copies_and_odd_rows(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(neighbours, "RECALL", 1.0)
    rng = np.random.default_rng(5)
    vectors = [*rng.integers(-3, 4, size=(80, 6)), *[[1, 1, 1, 0, 0, 0]] * 60, [0] * 6]
    df = table(spark, vectors, UNFIT).selectExpr("*", "1 as id", "2 as bucket", "3 as score")
    rows = {n: np.array(v, float) for n, v in enumerate(vectors) if np.any(v)}
    found = neighbours.nearest_vectors(df, df.where("vec_id % 7 = 0"), 5)
    got = {tuple(r) for r in found.collect()}
    want = plain_search(rows, {n: v for n, v in rows.items() if n % 7 == 0}, 5)
    if bucket_rows == 512:
        assert got == want
    else:  # many small buckets: some far rows may be missed, but each query finds as many
        assert len(got) == len(want) and len(got & want) > 0.9 * len(want)


def test_hashing_finds_nine_in_ten_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(40, size=6000)] + rng.normal(size=(6000, 16)) * 0.7
    vectors *= rng.uniform(0.5, 2, size=(6000, 1))
    df = table(spark, vectors)
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(df, df.where("vec_id % 50 = 0")).collect()}
    exact = vectors.astype(np.float32).astype(float)
    want = {(q, n) for q, _, n, _ in plain_search(dict(enumerate(exact)), {q: exact[q] for q in range(0, 6000, 50)}, 20)}
    assert len(got) == len(want) == 2400 and len(got & want) >= 0.9 * len(want)


def test_few_rows_find_all_others(spark):
    df = table(spark, [[1, 0], [0, 1], [1, 1]])
    got = [tuple(r) for r in neighbours.nearest_vectors(df, df.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 1.0), (0, 2, 1, 0.0)]
    assert neighbours.nearest_vectors(df.where("false"), df).collect() == []
    assert neighbours.nearest_vectors(df, df.where("false")).collect() == []
