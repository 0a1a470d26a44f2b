"""Fingerprints of documents by winnowing: a few hashes of each text, with their places.

Every run of GRAM characters has a rolling hash. Of each WINDOW neighbouring
hashes the smallest is kept, the last one if several are. So two texts that
share any run of GRAM + WINDOW - 1 characters share a kept hash, and its places
say where. Hashes that neighbouring windows agree on are kept once.

A text shorter than a window keeps the smallest of its hashes, one shorter than
GRAM the hash of the whole text, and a null or empty one nothing. Equal texts
have equal fingerprints.

A fingerprint is the base64 text of pairs of little-endian unsigned 32-bit
numbers: place in code points, then hash.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import other_columns
from huddle.llm.words import different, text_runs

GRAM = 12
WINDOW = 24
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = np.uint64(0xFFFFFFFF)


def powers(base: int, many: int) -> np.ndarray:
    steps = np.full(many, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hashes of each run of `gram` code points, as a polynomial that rolls from one run to the next."""
    many = len(codes) - gram + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes.astype(np.uint64) * powers(_BASE_INVERSE, len(codes)))])
    hashes = (sums[gram:] - sums[:many]) * powers(_BASE, many)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(32)


def smallest_in_windows(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each `window` neighbouring values."""
    many, width = len(values) - window + 1, 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:many], values[window - width:window - width + many])


def kept_grams(codes: np.ndarray, starts: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> list[np.ndarray]:
    """(place, hash) rows for each text; text t has the code points from `starts[t]` up to `starts[t + 1]`."""

    def kept(values: np.ndarray, start: int) -> np.ndarray:
        # A smaller number stands for a later place, so the last of equal hashes is the smallest value.
        places = _LAST - (values & _LAST) - np.uint64(start)
        rows = np.column_stack([places, values >> np.uint64(32)])
        return rows[np.concatenate([[True], places[1:] != places[:-1]])[:len(rows)]].astype("<u4")

    valued = lambda hashes: hashes << np.uint64(32) | (_LAST - np.arange(len(hashes), dtype=np.uint64))
    values = valued(gram_hashes(codes, gram)) if len(codes) >= gram else np.zeros(0, np.uint64)
    smallest = smallest_in_windows(values, window) if len(values) >= window else values[:0]
    out = []
    for start, stop in zip(starts.tolist(), starts[1:].tolist()):
        grams = stop - start - gram + 1
        if grams >= window:
            out.append(kept(smallest[start:start + grams - window + 1], start))
        elif grams > 0:
            out.append(kept(values[start:start + grams].min(keepdims=True), start))
        else:
            out.append(kept(valued(gram_hashes(codes[start:stop], stop - start)) if stop > start else values[:0], 0))
    return out


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        out = []
        for run in text_runs([pa.RecordBatch.from_arrays([texts], ["text"])]):
            found = [text or "" for text in run.column(0).to_pylist()]
            codes = np.frombuffer("".join(found).encode("utf-32-le"), "<u4")
            starts = np.cumsum([0, *map(len, found)])
            out += [base64.b64encode(rows.tobytes()).decode() for rows in kept_grams(codes, starts)]
        return pa.array(out, pa.string())

    return F.arrow_udf(fingerprints, "string")(text)


def read_fingerprint(fingerprint: str) -> np.ndarray:
    """(place, hash) rows of a fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4").reshape(-1, 2)


def alike(one: str, other: str) -> float:
    if one == other:
        return 1.0
    one, other = (different(read_fingerprint(x)[:, 1]) for x in (one, other))
    both = len(one) + len(other)
    return 2 * (both - len(different(np.concatenate([one, other])))) / both


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of hashes that two fingerprints have in common: 1 if equal, 0 if nothing is shared. Null counts as empty."""

    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([alike(a or "", b or "") for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())

    return F.arrow_udf(compared, "double")(one, other)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """The documents with their `fingerprint`; a column of that name is replaced."""
    return docs.select(*[F.col(f"`{c}`") for c in other_columns(docs, "fingerprint")], fingerprint("text").alias("fingerprint"))
