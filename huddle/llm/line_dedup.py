"""Removal of lines that many documents repeat, kept up to date as documents come and go.

An index holds the exact number of documents of every line key and, for each
shard of the keys, a cuckoo filter of those found in enough documents to be
dropped. Adding or removing documents changes the counts; a key that crosses
the threshold enters or leaves its shard's filter. Cleaning asks the filters
first, and only the keys that pass are looked up in the exact counts.

A line's key is the line without white space at its ends, in lower case (A-Z
only). A text that is null or empty has one empty line; empty keys are never
dropped. Repeated rows count as separate documents. Columns that the operator
does not make itself are carried along unchanged.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import carried, column_type, other_columns, stored, table, text_bytes

BLANKS = b" \t\n\x0b\x0c\r"
MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 16_384
SLOTS = 4


def line_key(line: bytes) -> bytes:
    """The 16-byte key of a line, or nothing for a blank one."""
    line = line.strip(BLANKS).lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else b""


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, key) once for each different line of each document."""

    def lines(batches):
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(text_bytes(batch.column(1))):
                found = set(map(line_key, text.split(b"\n"))) - {b""}
                rows += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(keys, pa.binary())], ["doc_id", "key"]
            )

    return docs.select("doc_id", "text").mapInArrow(lines, f"doc_id {column_type(docs, 'doc_id')}, key binary")


class CuckooFilter:
    """Set of keys with 16-bit fingerprints in two possible buckets each; keys can be deleted."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(keys * 1.6 / SLOTS).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def read(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        head = np.frombuffer(b"".join(k[:8] for k in keys), np.uint64)
        mark = np.maximum(head & np.uint64(0xFFFF), 1).astype(np.uint16)
        first = ((head >> np.uint64(16)) % np.uint64(len(self.slots))).astype(np.int64)
        return mark, first, first ^ self.jump(mark)

    def jump(self, mark):
        """What leads from one bucket of a fingerprint to the other."""
        return (np.asarray(mark, np.int64) * 0x5BD1E995) >> 7 & (len(self.slots) - 1)

    def holds(self, keys: list[bytes]) -> np.ndarray:
        mark, first, second = self.places(keys)
        return ((self.slots[first] == mark[:, None]) | (self.slots[second] == mark[:, None])).any(axis=1)

    def insert(self, keys: list[bytes]) -> bool:
        """False if a key finds no place: the filter then has to be built anew, and larger."""
        for mark, *both in zip(*self.places(keys)):
            at = next((b for b in both if not self.slots[b].all()), None)
            if at is None:
                at = both[0]
                for turn in range(500):  # move others on until one finds a free slot
                    mark, self.slots[at, turn % SLOTS] = self.slots[at, turn % SLOTS], mark
                    at = at ^ int(self.jump(mark))
                    if not self.slots[at].all():
                        break
                else:
                    return False
            self.slots[at, int(np.argmin(self.slots[at]))] = mark
        return True

    def delete(self, keys: list[bytes]) -> None:
        for mark, *both in zip(*self.places(keys)):
            at = next((b for b in both if (self.slots[b] == mark).any()), None)
            if at is not None:
                self.slots[at, int(np.argmax(self.slots[at] == mark))] = 0


def full_filter(keys: list[bytes]) -> CuckooFilter:
    size = len(keys)
    while not (made := CuckooFilter.sized(size)).insert(keys):
        size *= 2
    return made


@dataclass(frozen=True)
class LineIndex:
    """Counts (key, documents) and filters (shard, filter) as stored tables."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int

    def shard(self):
        return shard_of(self.shards)


def shard_of(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def changed_index(
    spark: SparkSession,
    index: LineIndex | None,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
    min_documents: int = MIN_DOCUMENTS,
) -> LineIndex:
    """The index after documents were added or removed, both given by their `document_lines`.

    Without an index a new one is begun. Removing what was added before
    restores the earlier counts and filters' answers. The old index stays
    valid until the caller drops it, so a job that stops halfway loses nothing.
    """
    min_documents = index.min_documents if index else min_documents
    parts = [lines.select("key", F.lit(0).alias("before"), F.lit(sign).alias("change"))
             for lines, sign in ((added, 1), (removed, -1)) if lines is not None]
    if index:
        parts.append(index.counts.select("key", F.col("documents").alias("before"), F.lit(0).alias("change")))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    sums = changes.groupBy("key").agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("documents"))
    sums = stored(sums, "line-counts")
    counts = sums.where("documents > 0").select("key", "documents")
    shards = 1 << max(0, (counts.count() - 1) // KEYS_PER_SHARD).bit_length()
    if index and index.shards == shards:
        crossed = sums.where((F.col("before") >= min_documents) != (F.col("documents") >= min_documents))
        crossed = crossed.select(shard_of(shards), "key", (F.col("documents") >= min_documents).alias("enters"))
        filters = index.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInArrow(
            changed_filter, "shard int, filter binary"
        )
        filters = stored(filters, "line-filters")
        if not filters.where("filter is null").isEmpty():  # a shard has outgrown its filter
            index = None
    if not index or index.shards != shards:
        repeated = counts.where(F.col("documents") >= min_documents).select(shard_of(shards), "key")
        filters = stored(repeated.groupBy("shard").applyInArrow(new_filter, "shard int, filter binary"), "line-filters")
    return LineIndex(counts, filters, shards, min_documents)


def new_filter(keys: pa.Table) -> pa.Table:
    made = full_filter(keys["key"].to_pylist())
    return pa.table({"shard": keys["shard"][:1], "filter": pa.array([made.slots.tobytes()], pa.binary())})


def changed_filter(old: pa.Table, crossed: pa.Table) -> pa.Table:
    keys, enters = crossed["key"].to_pylist(), crossed["enters"].to_pylist()
    entering = [k for k, e in zip(keys, enters) if e]
    if old.num_rows:
        now = CuckooFilter.read(old["filter"][0].as_py())
        now.delete([k for k, e in zip(keys, enters) if not e])
        fits = now.insert(entering)
    else:
        now, fits = full_filter(entering), True
    shard = (old if old.num_rows else crossed)["shard"][:1]
    return pa.table({"shard": shard, "filter": pa.array([now.slots.tobytes() if fits else None], pa.binary())})


def repeated_keys(index: LineIndex, keys: DataFrame) -> DataFrame:
    """Those of the given different keys that enough documents hold."""

    def maybe(asked: pa.Table, filters: pa.Table) -> pa.Table:
        if not asked.num_rows or not filters.num_rows:
            return asked.select(["key"])[:0]
        return asked.select(["key"]).filter(pa.array(CuckooFilter.read(filters["filter"][0].as_py()).holds(asked["key"].to_pylist())))

    passed = keys.select("key", index.shard()).groupBy("shard").cogroup(index.filters.groupBy("shard"))
    exact = index.counts.where(F.col("documents") >= index.min_documents)
    return passed.applyInArrow(maybe, "key binary").join(exact, "key", "left_semi")


def without_repeated_lines(docs: DataFrame, lines: DataFrame, index: LineIndex, keep_first: bool = False) -> DataFrame:
    """The documents without their repeated lines, with `n_lines` (before) and `n_dropped`.

    `lines` are the documents' own lines. A line that very many documents
    share is joined to them in a join that Spark can split. With `keep_first`
    each repeated line stays in the document with the smallest id that holds it.
    """
    repeated = repeated_keys(index, lines.select("key").distinct())
    if keep_first:
        firsts = lines.groupBy("key").agg(F.min("doc_id").alias("first"))
        repeated = stored(repeated.join(firsts, "key"), "repeated-lines")
    dropped = lines.join(repeated, "key")
    if keep_first:
        dropped = dropped.where("NOT doc_id <=> first")
    drops = dropped.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys"))
    own = ("doc_id", "text", "n_lines", "n_dropped")
    joined = docs.select("doc_id", "text", carried(docs, *own)).join(drops, F.col("doc_id").eqNullSafe(F.col("id")), "left")

    def cleaned(batches):
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, keys in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                parts = text.split(b"\n")
                counts.append(len(parts))
                if keys:
                    keys = set(keys)
                    parts = [x for x in parts if line_key(x) not in keys]
                dropped.append(counts[-1] - len(parts))
                texts.append(b"\n".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(dropped, pa.int64()), batch.column(3)],
                [*own, "rest"],
            )

    joined = joined.select("doc_id", "text", "keys", "rest")
    schema = f"doc_id {column_type(docs, 'doc_id')}, text string, n_lines long, n_dropped long, rest {column_type(joined, 'rest')}"
    return joined.mapInArrow(cleaned, schema).select(*own, *[f"rest.`{c}`" for c in other_columns(docs, *own)])


def deduplicated(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """`without_repeated_lines` of documents by an index of just these documents."""
    lines = stored(document_lines(docs), "lines")
    index = changed_index(spark, None, added=lines, min_documents=min_documents)
    return without_repeated_lines(docs, lines, index, keep_first)


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: its lines, those dropped as repeated, and a digest of the text that stays."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return deduplicated(spark, docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
