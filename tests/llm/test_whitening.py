import math

import numpy as np

from txnrisk.llm import queries, whitening


def test_components_equal_an_eigendecomposition():
    r = np.random.default_rng(3)
    for rank, width in ((1, 1), (7, 7), (40, 64), (64, 64)):
        rows = r.normal(size=(rank + 1, width)) * np.geomspace(1, 1e-3, width)
        covariance = np.cov(rows.T, bias=True).reshape(width, width)
        factor = whitening.pivoted_cholesky(covariance)
        assert np.allclose(factor @ factor.T, covariance, atol=1e-15)
        found, values = whitening.eigen(covariance, 32)
        want = np.linalg.eigvalsh(covariance)[::-1][:len(values)]
        assert np.allclose(values, want, rtol=1e-9) and len(values) == min(rank, 32)
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)
        assert np.allclose(covariance @ found, found * values, atol=1e-14)


def test_whitening_matches_one_machine(spark, tmp_path):
    """Odd rows: null vectors and entries, NaN, infinity, another length, repeated rows, and a common shift that costs digits."""
    r = np.random.default_rng(5)
    good = (r.normal(size=(300, 40)) @ r.normal(size=(40, 40)) + 5e4).tolist()
    rows = [(i, v, 1.0) for i, v in enumerate([*good, good[0], good[0]])]
    rows += [(900, None, 1.0), (901, [None] * 40, 1.0), (902, [math.nan] + [1.0] * 39, 1.0), (903, [math.inf] * 40, 1.0), (904, [1.0] * 39, 1.0),
             (905, [], 1.0), (None, good[1], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whiten_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * np.array([*good, good[0], good[0], good[1]])).astype(int)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = centred @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert len(got) == n * 32 and set(got.n) == {n} and got.identity_error.iloc[0] < 1e-9
    white = got[got.vec_id.notna()].pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(white), np.abs(want[:-1]), atol=1e-7)
    far = {int(i): sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[int(i)], x.sum(axis=0))) for i in (0, 7, 300)}
    assert {i: got.deviation[got.vec_id == i].iloc[0] for i in far} == far
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:32] / values.sum(), rtol=1e-9)


def test_tables_without_spread_have_no_components(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        rows, model, error = whitening.whitened_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"))
        assert [list(r.whitened) for r in rows.collect()] == [[]] * sum(v is not None for v in vectors) and error == 0
        assert [int(r.deviation) for r in rows.collect()] == [0] * model.n
