import numpy as np
import pytest

from huddle.llm.vector_search import quantised
from huddle.llm.whitening import eigenvectors, whitened, whitening_report


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [3, 3, 3, 1, 1, 0], [7, 7 - 1e-9, 7 - 2e-9, 1, 0, 0], [2], [4, 1], [0, 0, 0]])
def test_eigenvectors(values):
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, values[:4], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12) and np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-11)


def check(got, rows):
    """Compare with one dense computation over all rows."""
    kept = [(i, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors.T[::-1][:4]
    assert len(got) == 4 * len(kept)
    want = {(i, c + 1): (int(((n * x - sums) ** 2).sum()), (x - sums / n) @ vectors[c] / np.sqrt(values[c])) for i, x in kept for c in range(4)}
    sides = {}
    for r in got:
        deviation, place = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation) and abs(abs(r.whitened) - abs(place)) < 1e-8 and r.identity_error < 1e-9
        assert np.isclose(r.explained, values[r.component - 1] / np.trace(np.cov(fit.T, bias=True)))
        if abs(place) > 1e-6:
            assert sides.setdefault(r.component, r.whitened * place > 0) == (r.whitened * place > 0)


def test_odd_vectors_and_copies(spark):
    rng = np.random.default_rng(5)
    rows = [(i, np.float32(rng.normal(size=6) * [9, 5, 3, 2, 1, 1]).tolist()) for i in range(150)]
    rows += [(500 + i, rows[0][1]) for i in range(300)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("-inf")] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, component int")
    check(whitened(quantised(vectors)).collect(), rows)
    for few in (vectors.limit(0), vectors.where("vec_id >= 500"), vectors.where("vec_id = 900")):
        assert whitened(quantised(few)).count() == 0  # nothing varies


def test_report_over_whole_table(spark, sf001):
    check(whitening_report(spark, sf001).collect(), [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()])
