import numpy as np

from huddle.llm import hard_negatives as mining
from huddle.llm.hard_negatives import hard_negatives


def expected(anchors, rows):
    """Score every anchor with every row."""
    out = []
    for anchor, label, vector in anchors:
        scored = sorted((-int(vector @ v), i, other) for i, other, v in rows if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(j, -score) for score, j, other in scored if other != label and 30 * -positive <= 100 * -score <= 90 * -positive][:10]
            out += [(anchor, i, rank + 1, j, -positive, score) for rank, (j, score) in enumerate(fits)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(mining, "AT_ONCE", 20)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 7)) * 20
    rows = [(i, int(rng.integers(3)), np.floor(centres[rng.integers(12)] + rng.normal(size=7) * 9)) for i in range(600)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(200)] + [(2000, 1, np.zeros(7)), (2001, 9, rows[5][2])]
    odd = [(None, 1, rows[0][2]), (3000, None, rows[0][2]), (3001, 1, None)]
    table = spark.createDataFrame([(i, label, None if v is None else v.tolist(), "x") for i, label, v in rows + odd], "vec_id long, label int, vector array<double>, rank string")
    got = hard_negatives(table.where("vec_id % 50 = 0 OR vec_id IS NULL OR vec_id > 2000"), table)
    want = expected([r for r in rows if r[0] % 50 == 0 or r[0] > 2000], rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0


def test_search_skips_cells_that_cannot_help():
    rng = np.random.default_rng(8)
    points = np.repeat(np.eye(4) * 100, 500, axis=0) + rng.normal(size=(2000, 4))
    books = [mining.codebook(half, 4) for half in mining.halves(points)]
    cells = np.array([[0, 0, a, a + 500, 0, 0] for a in range(0, 2000, 500)], float)
    for cell in cells:
        part = mining.halves(points[int(cell[2]):int(cell[3])])
        cell[:2] = [np.bincount(mining.distances(half, book).argmin(axis=1)).argmax() for half, book in zip(part, books)]
        cell[4:] = [np.linalg.norm(half - book[int(at)], axis=1).max() for half, book, at in zip(part, books, cell[:2])]
    query = np.array([100.0, 0, 0, 0])
    bounds = list(mining.cells_by_bound(query, books, cells))
    assert sorted(b[1:] for b in bounds) == [(0, 500), (500, 1000), (1000, 1500), (1500, 2000)]
    assert [b[0] for b in bounds] == sorted((b[0] for b in bounds), reverse=True) and all((points[a:b] @ query).max() <= bound + 1e-6 for bound, a, b in bounds)
    looked = []

    class Noted(np.ndarray):
        def __getitem__(self, at):
            looked.append(at)
            return super().__getitem__(at)

    best = mining.best_in_windows(query, books, cells, points, np.arange(2000), np.ones(2000, bool).view(Noted), np.array([[-np.inf, np.inf]]), 3)
    assert [i for _, i, _ in best] == np.argsort(-(points @ query))[:3].tolist() and sum(map(len, looked)) <= 1000


def test_a_group_of_blocks_gives_each_window_only_its_best_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 10)
    rng = np.random.default_rng(9)
    table = spark.createDataFrame([(i, i % 2, rng.integers(-50, 50, 4).astype(float).tolist()) for i in range(1000)], "vec_id long, label int, vector array<double>")
    index, books = mining.multi_index(table, 4)
    everything = "array(struct(double('-infinity') AS low, double('infinity') AS high)) AS windows"
    found = mining.searched(table.where("vec_id < 5").selectExpr("*", everything), index, books, True, 3)
    groups = max(2 * spark.sparkContext.defaultParallelism, index.count() // mining.GROUP_BLOCKS)
    assert index.count() >= 100 and 5 * 3 <= found.count() <= 5 * 3 * groups
