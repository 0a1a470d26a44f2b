"""Words of many texts at once, as Arrow and numpy arrays.

Words are runs of anything but ASCII white space. Python only ever sees each
different word of a run of texts, so no worker has to remember words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are split in runs of about this many bytes, which keeps arrays small; a longer text is a run of its own.
RUN_BYTES = 1 << 20


@dataclass
class Words:
    """Word i of the texts is `different[codes[i]]`; text t has the words from `starts[t]` up to `starts[t + 1]`."""

    different: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in order, the same in all processes."""
        return string_hashes(self.different)[self.codes]


def different(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting whole numbers is many times faster than the hash table of np.unique."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def string_hashes(strings: pa.Array) -> np.ndarray:
    if not len(strings):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def text_runs(batches: Iterable[pa.RecordBatch], column: int = 0, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches that hold about `size` bytes of text in a column."""
    waiting, held = [], 0
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + size - held, "right"))
            if stop <= start and waiting:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
                continue
            stop = max(start + 1, stop)
            waiting.append(batch.slice(start, stop - start))
            held += int(ends[stop - 1] - before)
            start = stop
    if waiting:
        yield pa.concat_batches(waiting)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text, with A-Z in lower case if asked. Null is the empty text."""
    texts = texts.cast(pa.string()).fill_null("")
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts))
    coded = lists.flatten().dictionary_encode()
    codes, starts = coded.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # an empty text is split into one empty word
        full = codes != empty
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        codes = codes[full]
    return Words(coded.dictionary, codes, starts)
