"""Packs documents into training sequences of one length with little padding.

Every whole window of a document is a sequence of its own. The tails that are
left are packed by their lengths alone:

1. Combinations of up to three lengths (in steps of `STEP` tokens) that fill a
   window are enumerated, and non-negative least squares finds how often to
   repeat each so that the counts of all lengths are used up.
2. The repeats are rounded down to what is there.
3. Remaining tails fill further windows one after another; the one that
   reaches a window's end is cut there.

A null text is an empty document: just its end id. Repeated rows are packed as
often as they occur, and only `doc_id` is carried along.

The plan depends only on how many tails have each length, so it is small at any
size of the corpus. Each tail finds its place from its number among the tails
of its length; no task sees more than its own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored, table
from huddle.llm.tokens import tokenised, tokenizer_path

SEQUENCE_TOKENS = 2048
STEP = 8


def combinations_that_fill(bins: int) -> list[tuple[int, ...]]:
    """All ways to write `bins` as one, two or three positive whole numbers, largest first."""
    pairs = [(bins - b, b) for b in range(1, bins // 2 + 1)]
    triples = [(bins - b - c, b, c) for c in range(1, bins // 3 + 1) for b in range(c, (bins - c) // 2 + 1)]
    return [(bins,), *pairs, *triples]


def non_negative_solution(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |matrix x - target|, by active sets.

    Columns enter by steepest descent; one that would turn negative leaves
    again. Any early stop still gives a usable x, only more remains for the
    last packing step.
    """
    x, used = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * len(target)):
        slope = matrix.T @ (target - matrix @ x)
        slope[used] = 0
        if slope.max(initial=0) <= 1e-6 * max(1, target.max(initial=0)):
            break
        used[np.argmax(slope)] = True
        while True:
            part = matrix[:, used]
            best = np.linalg.solve(part.T @ part + 1e-9 * np.eye(part.shape[1]), part.T @ target)
            if best.min(initial=0) >= 0:
                x[:] = 0
                x[used] = best
                break
            now = x[used]
            falls = best < 0
            step = (now[falls] / (now[falls] - best[falls])).min()
            x[used] = np.maximum(now + step * (best - now), 0)
            leaving = np.flatnonzero(used)[falls & (x[used] <= 1e-9)]
            if not len(leaving):
                leaving = np.flatnonzero(used)[[np.argmin(best)]]
            used[leaving] = False
            x[leaving] = 0
    return x


@dataclass
class Plan:
    """Where the n-th tail of each length goes."""

    size: int
    before: np.ndarray  # for each length, the shorter tails in its bin
    bins: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # for each bin: stop, repeats, first sequence, slot
    left_from: np.ndarray  # for each length, the first number that the combinations leave over
    left_at: np.ndarray  # and where that one starts in the stream of what is left over
    left_sequence: int
    sequences: int

    def pieces(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        """(start in the tail, length, sequence, slot) of each piece of a tail; slots order a sequence."""
        place = self.before[length] + number
        stops, repeats, first, slot = self.bins[-(-length // STEP)]
        if number < self.left_from[length]:
            at = int(np.searchsorted(stops, place, "right"))
            within = place - (stops[at - 1] if at else 0)
            return [(0, length, int(first[at] + within % repeats[at]), int(slot[at] + within // repeats[at]))]
        at = int(self.left_at[length] + (number - self.left_from[length]) * length)
        out, start = [], 0
        while start < length:
            sequence, slot = divmod(at + start, self.size)
            take = min(length - start, self.size - slot)
            out.append((start, take, self.left_sequence + sequence, slot))
            start += take
        return out


def plan_for(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> Plan:
    """The plan for `counts[n]` tails of n tokens, n < size."""
    n_bins = -(-size // STEP)
    bin_of = -(-np.arange(size) // STEP)
    in_bin = np.bincount(bin_of, counts, n_bins + 1).astype(np.int64)
    running = np.cumsum(counts)
    before = running - counts - np.concatenate([[0], np.cumsum(in_bin)])[bin_of]
    fills = combinations_that_fill(size // STEP)
    matrix = np.zeros((n_bins + 1, len(fills)))
    for at, fill in enumerate(fills):
        np.add.at(matrix[:, at], list(fill), 1)
    wanted = non_negative_solution(matrix, in_bin.astype(float))
    left, sequence, slots = in_bin.copy(), 0, [[] for _ in range(n_bins + 1)]
    for at in np.argsort(-wanted, kind="stable"):
        own, needs = np.unique(fills[at], return_counts=True)
        repeats = int(min(round(wanted[at]), *(left[own] // needs)))
        if repeats <= 0:
            continue
        left[own] -= repeats * needs
        slot = 0
        for b, many in zip(own, needs):
            slots[b].append((many * repeats, repeats, sequence, slot))
            slot += many
        sequence += repeats
    bins = [tuple(np.array(column, np.int64) for column in zip(*s)) if s else (np.zeros(0, np.int64),) * 4 for s in slots]
    bins = [(np.cumsum(takes), repeats, first, slot) for takes, repeats, first, slot in bins]
    taken = (in_bin - left)[bin_of]
    left_from = np.clip(taken - before, 0, counts)
    tokens = (counts - left_from) * np.arange(size)
    total = int(tokens.sum())
    return Plan(size, before, bins, left_from, np.cumsum(tokens) - tokens, sequence, sequence + -(-total // size))


def numbered_tails(ids: DataFrame, size: int) -> DataFrame:
    """The documents with the length of their tail and its number among the equal ones of its part."""

    def numbered(batches):
        part, seen, windows = TaskContext.get().partitionId(), np.zeros(size, np.int64), 0
        for batch in batches:
            tails, numbers, whole = [], [], []
            for length in pc.binary_length(batch.column(1)).to_numpy() // 4:
                tails.append(length % size)
                numbers.append(seen[length % size])
                whole.append(windows)
                seen[length % size] += 1
                windows += length // size
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(tails), pa.int32()), pa.array(tails, pa.int32()),
                 pa.array(numbers, pa.int64()), pa.array(whole, pa.int64())],
                ["doc_id", "ids", "part", "tail", "number", "windows"],
            )

    schema = f"doc_id {column_type(ids, 'doc_id')}, ids binary, part int, tail int, number long, windows long"
    return ids.select("doc_id", "ids").mapInArrow(numbered, schema)


def packed_pieces(ids: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents (doc_id, ids) with their sequences.

    Columns: `doc_id`, `start` (ids of the document before the piece),
    `length`, `ids`, `doc_tokens`, `sequence_id`, and `slot`, which orders the
    pieces of a sequence.
    """
    tails = stored(numbered_tails(ids, size), "tails", "zstd")
    counts = tails.groupBy("part", "tail").agg(
        F.count("*").alias("n"), F.sum(F.expr(f"length(ids) div 4 div {size}")).alias("windows")
    )
    counts = stored(counts, "tail-counts")
    histogram = np.zeros(size, np.int64)
    for row in counts.groupBy("tail").agg(F.sum("n").alias("n")).collect():
        histogram[row.tail] = row.n
    histogram[0] = 0
    plan = tails.sparkSession.sparkContext.broadcast(plan_for(histogram, size))
    earlier = lambda column, *by: F.sum(column).over(Window.partitionBy(*by).orderBy("part")) - F.col(column)
    first_number = counts.select("part", "tail", earlier("n", "tail").alias("first_number"))
    windows = counts.groupBy("part").agg(F.sum("windows").alias("windows"))
    first_window = windows.select("part", earlier("windows").alias("first_window"))

    def placed(batches):
        plan_now = plan.value
        for batch in batches:
            rows, out = [], []
            for row, (text, tail, number, window) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(1, 5)))):
                total = len(text) // 4
                pieces = [(at * size, size, plan_now.sequences + window + at, 0) for at in range(total // size)]
                if tail:
                    pieces += [(total - tail + start, *rest) for start, *rest in plan_now.pieces(tail, number)]
                rows += [row] * len(pieces)
                out += [(start, length, text[4 * start:4 * (start + length)], total, *rest) for start, length, *rest in pieces]
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), *map(pa.array, columns, kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "slot"],
            )

    joined = tails.join(first_number, ["part", "tail"]).join(first_window, "part").select(
        "doc_id", "ids", "tail", (F.col("number") + F.col("first_number")).alias("number"),
        (F.col("windows") + F.col("first_window")).alias("window"),
    )
    schema = f"doc_id {column_type(ids, 'doc_id')}, start long, length long, ids binary, doc_tokens long, sequence_id long, slot int"
    return joined.mapInArrow(placed, schema)


def with_offsets(pieces: DataFrame) -> DataFrame:
    """The pieces with `offset`, their place in the sequence, instead of `slot`."""
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long"))).drop("slot")


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents; give each piece's place and the checksum of its ids."""
    pieces = packed_pieces(tokenised(table(spark, source_dir, "documents"), tokenizer_path()))
    return with_offsets(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
