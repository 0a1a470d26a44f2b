"""Mines hard negatives: rows of another label that score a little less than an anchor's positives.

The index is an inverted multi-index. Each half of the vectors' space has a
codebook, and a vector belongs to the cell of its nearest codeword in both. A
search visits cells by the largest score that their codewords and radii allow:
a heap steps through both codebooks' bounds from the best pair on. It stops
once no cell that is left can hold anything better than what each window of
scores already has.

Codebooks are fitted on a bounded sample; all vectors are indexed. The index is
cut into blocks, so a large cell, or many copies of a vector, lie in several.
Blocks of anchors meet blocks of the index, and Spark merges what they find, so
neither passes through the driver.

Rows without an id, a label or a usable vector take no part. Rows that share the
anchor's id are never its positives or negatives; other repeated rows count as
often as they occur. Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored
from huddle.llm.vector_search import distances, matrix

CODEWORDS = 8
# Vectors that the codebooks are fitted on, at most.
SAMPLE = 4096
# Indexed vectors and anchors that meet in one step.
BLOCK_VECTORS = 2048
BLOCK_ANCHORS = 256
# Blocks of the index that one task keeps for its anchors, on average at most.
GROUP_BLOCKS = 32
# Vectors scored between two looks at the bounds.
AT_ONCE = 512
POSITIVES = 5
NEGATIVES = 10
# Scores of negatives, in percent of the positive's.
RANGE = (30, 90)
# Scores and ids of the best rows before a search.
NOTHING = np.zeros(0), np.zeros(0, np.int64)


def codebook(points: np.ndarray, many: int, rounds: int = 8) -> np.ndarray:
    """Codewords of points: means of the points nearest to each, from different points on."""
    words = np.unique(points, axis=0)
    words = words[np.random.default_rng(0).permutation(len(words))[:many]].copy()
    for _ in range(rounds):
        nearest = distances(points, words).argmin(axis=1)
        for at in np.unique(nearest):
            words[at] = points[nearest == at].mean(axis=0)
    return words


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points[:, :points.shape[1] // 2], points[:, points.shape[1] // 2:]


def multi_index(vectors: DataFrame, size: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Blocks (block, ids, labels, points, cells) of all vectors, and the two codebooks.

    `cells` lists (first codeword, second, start, stop, first radius, second) of each cell in a block.
    """
    sample = matrix([r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()], size)
    books = [codebook(half, CODEWORDS) for half in halves(sample)]

    def placed(batches):
        for batch in batches:
            points = matrix(batch.column(2).to_pylist(), size)
            first, second = (distances(half, book).argmin(axis=1) for half, book in zip(halves(points), books))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first * CODEWORDS + second, pa.int32())], ["vec_id", "label", "vector", "cell"])

    def blocks(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                points, cell = matrix(part.column(2).to_pylist(), size), part.column(3).to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
                radii = [np.linalg.norm(half - book[at], axis=1) for half, book, at in zip(halves(points), books, divmod(cell, CODEWORDS))]
                cells = [[*divmod(int(cell[a]), CODEWORDS), a, b, radii[0][a:b].max(), radii[1][a:b].max()] for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([part.column(1).to_pylist()], pa.list_(pa.int64())),
                     pa.array([points.tobytes()], pa.binary()), pa.array([np.array(cells, float).reshape(-1).tolist()], pa.list_(pa.float64()))],
                    ["ids", "labels", "points", "cells"],
                )

    kind = column_type(vectors, "label")
    cells = stored(vectors.select("vec_id", "label", "vector").mapInArrow(placed, f"vec_id long, label {kind}, vector array<double>, cell int"), "vector-cells")
    ordered = cells.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    index = ordered.mapInArrow(blocks, "ids array<long>, labels array<long>, points binary, cells array<double>")
    return stored(index.withColumn("block", F.monotonically_increasing_id()), "multi-index"), books


def cells_by_bound(query: np.ndarray, books: list[np.ndarray], cells: np.ndarray):
    """(bound, start, stop) of a block's cells by falling bound of the scores in them."""
    where = {(int(a), int(b)): (int(start), int(stop)) for a, b, start, stop, *_ in cells}
    half, bounds = len(query) // 2, []
    for part, book, column in ((query[:half], books[0], 0), (query[half:], books[1], 1)):
        words = np.unique(cells[:, column]).astype(int)
        radii = np.array([cells[cells[:, column] == word, 4 + column].max() for word in words])
        best = book[words] @ part + np.linalg.norm(part) * radii
        order = np.argsort(-best)
        bounds.append((best[order].tolist(), words[order].tolist()))
    (ones, first), (others, second) = bounds
    heap, seen = [(-ones[0] - others[0], 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heapq.heappop(heap)
        if (cell := where.get((first[i], second[j]))) is not None:
            yield -bound, *cell
        for step in ((i + 1, j), (i, j + 1)):
            if step not in seen and step[0] < len(ones) and step[1] < len(others):
                seen.add(step)
                heapq.heappush(heap, (-ones[step[0]] - others[step[1]], *step))


def in_windows(scores: np.ndarray, windows: np.ndarray, many: int) -> list[np.ndarray]:
    """Places of the first `many` scores that lie in each window (low, high)."""
    return [np.flatnonzero((scores >= low) & (scores <= high))[:many] for low, high in windows]


def merged(best, scores: np.ndarray, ids: np.ndarray, windows: np.ndarray, many: int):
    """The best `many` rows in each window out of `best` and more (scores, ids), and the least score that still improves each window."""
    scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], ids])
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    kept = in_windows(scores, windows, many)
    needed = np.array([scores[places[-1]] if len(places) == many else low for places, (low, _) in zip(kept, windows)])
    places = np.unique(np.concatenate(kept))
    return (scores[places], ids[places]), needed


def searched_by_bound(query, books, cells, points, ids, usable, windows: np.ndarray, many: int):
    """What `merged` gives for one block's usable vectors, without a look at cells that can't improve it."""
    best, needed, waiting, size = NOTHING, windows[:, 0], [], 0
    slack = 1e-6 * (1 + np.linalg.norm(query) * np.sqrt((points**2).sum(axis=1).max()))

    def look():
        at = np.concatenate([np.arange(a, b) for a, b in waiting])
        at = at[usable[at]]
        scores = points[at] @ query
        fits = (scores >= needed.min()) & (scores <= windows[:, 1].max())
        return merged(best, scores[fits], ids[at[fits]], windows, many)

    for bound, start, stop in cells_by_bound(query, books, cells):
        if bound + slack < needed.min():
            break
        waiting.append((start, stop))
        size += stop - start
        if size >= AT_ONCE:
            best, needed = look()
            waiting, size = [], 0
    return look() if waiting else (best, needed)


class Search:
    """One block of anchors on its way through a group of index blocks."""

    def __init__(self, anchors: list[dict], books: list[np.ndarray], same_label: bool, many: int):
        self.books, self.same_label, self.many = books, same_label, many
        self.own, self.label = (np.array([a[name] for a in anchors], np.int64)[:, None] for name in ("vec_id", "label"))
        self.points = matrix([a["vector"] for a in anchors], sum(book.shape[1] for book in books))
        self.windows = [np.array([(w["low"], w["high"]) for w in a["windows"]], float) for a in anchors]
        self.best = [NOTHING] * len(anchors)
        # Least and greatest score that improve each window; anchors with fewer windows have some that nothing fits.
        self.needed = np.full((len(anchors), max(map(len, self.windows))), np.inf)
        self.most = np.full(self.needed.shape, -np.inf)
        for at, windows in enumerate(self.windows):
            self.needed[at, :len(windows)], self.most[at, :len(windows)] = windows.T
        self.begun = False

    def keep(self, at: int, found) -> None:
        self.best[at], needed = found
        self.needed[at, :len(needed)] = needed

    def look(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, cells: np.ndarray) -> None:
        """Improve the best rows of all anchors by one block of the index."""
        if not self.begun:
            for at, query in enumerate(self.points):
                usable = ((labels == self.label[at]) == self.same_label) & (ids != self.own[at])
                self.keep(at, searched_by_bound(query, self.books, cells, points, ids, usable, self.windows[at], self.many))
            self.begun = True
            return
        # The next blocks rarely hold anything better, so all anchors that their bounds admit look at once.
        bound = sum(
            half @ book[cells[:, column].astype(int)].T + np.linalg.norm(half, axis=1)[:, None] * cells[:, 4 + column]
            for column, (half, book) in enumerate(zip(halves(self.points), self.books))
        ).max(axis=1)
        slack = 1e-6 * (1 + np.linalg.norm(self.points, axis=1) * np.sqrt((points**2).sum(axis=1).max()))
        near = np.flatnonzero(bound + slack >= self.needed.min(axis=1))
        scores = self.points[near] @ points.T
        fits = np.zeros(scores.shape, bool)
        for needed, most in zip(self.needed[near].T, self.most[near].T):
            fits |= (scores >= needed[:, None]) & (scores <= most[:, None])
        fits &= ((labels == self.label[near]) == self.same_label) & (ids != self.own[near])
        for row in np.flatnonzero(fits.any(axis=1)):
            at, places = near[row], np.flatnonzero(fits[row])
            self.keep(at, merged(self.best[at], scores[row, places], ids[places], self.windows[at], self.many))

    def found(self) -> pa.RecordBatch:
        rows = [(int(own), *hit) for own, best, windows in zip(self.own[:, 0], self.best, self.windows) for hit in listed(best, windows, self.many)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 4], ["anchor_id", "window", "vec_id", "score"])


def listed(best, windows: np.ndarray, many: int) -> list[tuple[int, int, int]]:
    """(window, id, score) of the rows that (scores, ids) hold for each window."""
    scores, found = best
    return [(window, int(found[at]), int(scores[at])) for window, places in enumerate(in_windows(scores, windows, many)) for at in places]


def best_in_windows(query, books, cells, points, ids, usable, windows: np.ndarray, many: int) -> list[tuple[int, int, int]]:
    """(window, id, score) of the best `many` usable vectors of one block whose score lies in each window."""
    return listed(searched_by_bound(query, books, cells, points, ids, usable, windows, many)[0], windows, many)


def searched(anchors: DataFrame, index: DataFrame, books: list[np.ndarray], same_label: bool, many: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): for each anchor (vec_id, label, vector, windows) the best of every group of index blocks.

    What an anchor found in one block of a group narrows its search in the next,
    and only the best of the whole group leave the task.
    """
    blocks = index.count()
    groups = max(min(blocks, 2 * anchors.sparkSession.sparkContext.defaultParallelism), blocks // GROUP_BLOCKS, 1)

    def found(batches):
        part, search = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                group, number, anchors, ids, labels, points, cells = (column[at] for column in batch.columns)
                if (group, number) != part:
                    if search:
                        yield search.found()
                    part, search = (group, number), Search(anchors.as_py(), books, same_label, many)
                ids, labels, cells = (x.values.to_numpy() for x in (ids, labels, cells))
                search.look(ids, labels, np.frombuffer(points.as_py()).reshape(len(ids), -1), cells.reshape(-1, 6))
        if search:
            yield search.found()

    count = anchors.count() // BLOCK_ANCHORS + 1
    anchors = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("part")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors")
    )
    # Each block of anchors goes to every group of index blocks. These copies outgrow a broadcast.
    anchors = anchors.select("part", "anchors", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    index = index.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
    return anchors.hint("merge").join(index, "group").select("group", "part", "anchors", "ids", "labels", "points", "cells").mapInArrow(
        found, "anchor_id long, window long, vec_id long, score long"
    )


def first_of(found: DataFrame, many: int, *by: str) -> DataFrame:
    """The best `many` rows of each group with their rank: highest score, then smallest id."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, limits: tuple[int, int] = RANGE) -> DataFrame:
    """Negatives of each anchor and positive; both tables hold (vec_id, label, vector).

    Positives are the best rows of the anchor's label. Negatives are the best
    rows of other labels whose score is within `limits`, in percent of the positive's.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    anchors, vectors = (stored(df.where(usable).select("vec_id", "label", "vector"), "labelled-vectors") for df in (anchors, vectors))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not size or anchors.isEmpty():
        return anchors.sparkSession.createDataFrame([], schema)
    index, books = multi_index(vectors, size)
    everything = F.expr("array(struct(double('-infinity') AS low, double('infinity') AS high))")
    near = first_of(searched(anchors.withColumn("windows", everything), index, books, True, positives), positives, "anchor_id")
    least, most = limits
    near = stored(near.where("score >= 0").select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {least} + 99) div 100").alias("low"), F.expr(f"score * {most} div 100").alias("high"),
    ), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("windows"))
    found = searched(anchors.dropDuplicates(["vec_id"]).join(windows, "vec_id"), index, books, False, negatives)
    return first_of(found, negatives, "anchor_id", "window").join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
