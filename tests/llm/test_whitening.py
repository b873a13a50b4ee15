import numpy as np
import pytest

from petledger.llm.whitening import embeddings_whitened, fit, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation string, x int"


def by_hand(vectors):
    """Components, variances and exact deviations of the distinct grid vectors."""
    x = np.floor(np.float64(vectors) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    _, spread, components = np.linalg.svd(centred, full_matrices=False)
    return n, [sum(int(d) ** 2 for d in n * row - sums) for row in x], components.T, spread**2 / n, x - sums / n


@pytest.mark.parametrize("scales", [[5, 4, 3, 2, 1, 0.5], [3000, 50, 1, 0.3, 0.3, 0.1], [2, 1, 0.5, 0, 0, 0]])
def test_matches_the_covariance(spark, scales):
    rng = np.random.default_rng(1)
    turned, _ = np.linalg.qr(rng.normal(size=(6, 6))) if scales[-1] else (np.eye(6), None)
    vectors = (rng.normal(size=(500, 6)) * scales @ turned + 3).astype("float32")
    vectors[100:400] = vectors[7]  # one vector holds most rows
    rows = [(i, [float(c) for c in v], "own", 1) for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-3, [float("nan")] * 6), (-4, [float("inf")] * 6), (-5, []), (-6, [1.0])]
    docs = spark.createDataFrame(rows + [(*o, None, None) for o in odd], SCHEMA).repartition(5)
    n, deviations, components, values, centred = by_hand(vectors)
    model = fit(docs)
    kept = min(4, sum(s > 0 for s in scales))
    assert model.n == n and len(model.variances) == kept and model.error < 1e-9
    assert np.allclose(model.variances, values[:kept], rtol=1e-9)
    got = sorted(whiten(docs, model).collect())
    assert [r["vec_id"] for r in got] == list(range(500)) and [r["deviation"] for r in got] == deviations
    want = centred @ components[:, :kept] / np.sqrt(values[:kept])
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(want), rtol=1e-6, atol=1e-7)


def test_without_spread_or_vectors(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 2.0], None, None)] * 3 + [(2, None, None, None)], SCHEMA)
    model = fit(same)
    assert model.n == 1 and [r["whitened"] for r in whiten(same, model).collect()] == [[]] * 3
    assert fit(same.where("vec_id = 2")) is None
    for name, rows in (("same", same), ("empty", same.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert embeddings_whitened(spark, f"{tmp_path}/{name}").collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    far = [(1, [1e6, 0.0], None, None), (2, [-1e12, 1.0], None, None), (3, [1e6, 1.0], None, None)]
    rows = spark.createDataFrame(far, SCHEMA)
    assert [r["deviation"] for r in sorted(whiten(rows, fit(rows)).collect())] == [None] * 3
