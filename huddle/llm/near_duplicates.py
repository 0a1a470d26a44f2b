"""Groups documents whose sets of word shingles are nearly equal.

1. Documents with equal shingle sets form a class; from here on a class counts once.
2. A SuperMinHash signature of each set is cut into bands. Classes that agree in
   a band share a bucket.
3. In every bucket each class is compared with a few leaders, on the full sets, and
   union-find joins what is similar. That connects most copies, so a group of
   copies never expands into all its pairs.
4. What a bucket then still holds outside its largest group meets all its other
   classes in blocks. A task compares signatures first, then full sets, skips
   what is connected by then, and gives only the links that connect something.

So every pair in a bucket is either compared or already connected, however large
the bucket is.

Words are runs of anything but white space, in lower case (A-Z only). A text
with fewer words than a shingle has its whole sequence as its only shingle. A
null or empty text has no shingles and is linked with nothing, and neither is a
document without an id. Repeated rows are duplicates of each other.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored, table
from huddle.llm.words import different, split_words, text_runs

WORDS = 5
PERCENT = 80
# Two sets of similarity s share a band with probability 1 - (1 - s^5)^32: over
# 0.99999 at 0.8, under 0.08 at 0.3.
BANDS = 32
BAND_VALUES = 5
ELEMENTS_AT_ONCE = 150_000
# Leaders of a bucket in the first and the second pass.
LEADERS = (1, 4)
# Classes of a bucket that are compared together, on average.
BLOCK = 128
# Signatures may agree in this share of their places less than the sets do: over
# five standard deviations, so that a similar pair is missed once in ten million.
MARGIN = 0.15

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` word hashes."""
    out = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for place in range(size):
        out = mixed(out * _ODD + hashes[place:len(hashes) - size + 1 + place])
    return out


def shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's different shingles as sorted 64-bit hashes."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    whole, out = rolled(hashes, size), []
    for start, stop in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if stop - start >= size:
            out.append(different(whole[start:stop - size + 1]))
        else:
            out.append(rolled(hashes[start:stop], stop - start) if stop > start else np.zeros(0, np.uint64))
    return out


def superminhash(elements: np.ndarray, owners: np.ndarray, sets: int, length: int) -> np.ndarray:
    """Signatures of several sets at once: row s holds the values of set s.

    In turn j every element draws the next place of its own random permutation
    and a value in [j, j + 1); a place keeps its smallest value. A set is done
    as soon as all its places hold values that later turns cannot lower.
    """
    values = np.full((sets, length), np.iinfo(np.uint64).max, np.uint64)
    order = None
    for turn in range(length):
        if turn:
            active = ((values.max(axis=1) >> np.uint64(40)) >= turn)[owners]
            if not active.any():
                break
            elements, owners = elements[active], owners[active]
            if order is None:
                places = places[active]
                order = np.tile(np.arange(length, dtype=np.int16), (len(places), 1))
                order[np.arange(len(places)), places] = 0
            else:
                order = order[active]
        drawn = mixed(elements + np.uint64((turn + 1) * int(_ODD) % 2**64))
        places = turn + ((drawn & np.uint64(0xFFFFFF)) * np.uint64(length - turn) >> np.uint64(24)).astype(np.int64)
        if turn:
            each = np.arange(len(places))
            swapped = order[each, places].astype(np.int64)
            order[each, places] = order[:, turn]
            places = swapped
        np.minimum.at(values.reshape(-1), owners * length + places, np.uint64(turn << 40) | (drawn >> np.uint64(24)))
    return values


def band_keys(signatures: np.ndarray) -> np.ndarray:
    parts = signatures.reshape(len(signatures), BANDS, BAND_VALUES)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for place in range(BAND_VALUES):
        keys = mixed(keys * _ODD + parts[:, :, place])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> pa.Array:
    """One random byte for each place of a signature."""
    return pa.array([row.tobytes() for row in signatures.astype(np.uint8)], pa.binary())


def set_key(elements: np.ndarray) -> bytes | None:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if len(elements) else None


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, set_key, n_shingles, bands, sketch) of each document."""

    def signed(batches):
        for batch in text_runs(batches, 1):
            sets, start = shingles(batch.column(1), size), 0
            while start < len(sets):
                stop, many = start, 0
                while stop < len(sets) and (stop == start or many + len(sets[stop]) <= ELEMENTS_AT_ONCE):
                    many += len(sets[stop])
                    stop += 1
                part = sets[start:stop]
                owners = np.repeat(np.arange(len(part)), [len(s) for s in part])
                signed_sets = superminhash(np.concatenate(part), owners, len(part), BANDS * BAND_VALUES)
                bands = band_keys(signed_sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:stop],
                        pa.array(map(set_key, part), pa.binary()),
                        pa.array([len(s) for s in part], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1))),
                        sketches(signed_sets),
                    ],
                    ["doc_id", "set_key", "n_shingles", "bands", "sketch"],
                )
                start = stop

    schema = f"doc_id {column_type(docs, 'doc_id')}, set_key binary, n_shingles long, bands array<long>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(signed, schema)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(set_key, elements) of each document with words."""

    def sets(batches):
        for batch in text_runs(batches):
            found = [s for s in shingles(batch.column(0), size) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_key, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())], ["set_key", "elements"]
            )

    return docs.select("text").mapInArrow(sets, "set_key binary, elements binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set keys that are similar enough on their full sets."""

    def confirmed(batches):
        for batch in batches:
            fits = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_py(), np.uint64) for x in (one, other))
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                fits.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(fits, pa.bool_()))

    first = sets.select(F.col("set_key").alias("a"), F.col("elements").alias("one"))
    second = sets.select(F.col("set_key").alias("b"), F.col("elements").alias("other"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "one", "other").mapInArrow(confirmed, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for links (a, b): the smallest node that each linked node can reach.

    Each task first joins its own links by union-find; the roots then travel
    along the remaining links, and each root's own root replaces it, until
    nothing changes.
    """

    def forests(batches):
        parent = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(map(root, nodes), pa.binary())], ["a", "b"])

    trees = stored(links.mapInArrow(forests, "a binary, b binary"), "forests")
    both = trees.unionByName(trees.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = roots.join(near, "node").join(above, "root").select(
            "node", F.least("near", "above", "root").alias("root"), (F.least("near", "above") < F.col("root")).alias("moved")
        )
        moved = stored(moved, "roots")
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def unsettled(members: DataFrame, roots: DataFrame | None, least: int) -> DataFrame:
    """The members of buckets that hold several groups and at least so many classes.

    Each comes with its `root`, the bucket's `largest` group and its `size`.
    """
    if roots is None:
        named = members.withColumn("root", F.col("set_key"))
    else:
        named = members.join(roots, members.set_key == roots.node, "left").select(*members.columns, F.coalesce("root", "set_key").alias("root"))
    groups = named.groupBy("bucket", "root").agg(F.count("*").alias("many")).groupBy("bucket").agg(
        F.count("*").alias("groups"), F.max(F.struct("many", "root")).root.alias("largest"), F.sum("many").alias("size")
    )
    return stored(named.join(groups.where(f"groups > 1 AND size >= {least}").drop("groups"), "bucket"), "buckets")


def leader_pairs(named: DataFrame, leaders: int, percent: int) -> DataFrame:
    """(a, b): each class of a bucket with its leaders, each the least class of its share."""
    least = named.groupBy("bucket", F.pmod(F.xxhash64("set_key"), F.lit(leaders)).alias("share")).agg(
        F.min(F.struct("set_key", "n_shingles", "root")).alias("leader")
    )
    least = least.select("bucket", "leader.*").toDF("bucket", "leader", "leader_size", "leader_root")
    close = 100 * F.least("n_shingles", "leader_size") >= percent * F.greatest("n_shingles", "leader_size")
    pairs = named.join(least, "bucket").where((F.col("root") != F.col("leader_root")) & close)
    return pairs.select(F.least("set_key", "leader").alias("a"), F.greatest("set_key", "leader").alias("b")).distinct()


@dataclass
class Block:
    """Classes of one bucket that are compared together."""

    keys: list[bytes]
    sizes: np.ndarray
    roots: list[bytes]
    waits: np.ndarray
    bands: np.ndarray
    sketches: np.ndarray
    sets: list[bytes]

    @classmethod
    def of(cls, items: pa.StructArray) -> Block:
        keys, sizes, roots, waits, bands, sketch, sets = (items.field(i) for i in range(7))
        wide = lambda values, kind: np.frombuffer(b"".join(values), kind).reshape(len(keys), -1)
        bands = bands.flatten().to_numpy().reshape(len(keys), -1)
        return cls(keys.to_pylist(), sizes.to_numpy(), roots.to_pylist(), waits.to_numpy(zero_copy_only=False), bands, wide(sketch.to_pylist(), np.uint8), sets.to_pylist())


def similar_to(one: bytes, others: list[bytes], percent: int) -> np.ndarray:
    """Which of the other sets are similar enough to one."""
    one, many = np.frombuffer(one, np.uint64), np.array([len(x) // 8 for x in others])
    joined = np.frombuffer(b"".join(others), np.uint64)
    at = np.searchsorted(one, joined)
    found = one[np.minimum(at, len(one) - 1)] == joined
    shared = np.add.reduceat(found, np.cumsum(many) - many, dtype=np.int64)
    return 100 * shared >= percent * (len(one) + many - shared)


def block_links(bucket: int, waiting: Block, block: Block, percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect groups of two blocks; pairs within a group, old or new, are not compared."""
    least = (percent / 100 - MARGIN) * BANDS * BAND_VALUES
    numbers = {root: n for n, root in enumerate(dict.fromkeys([*waiting.roots, *block.roots]))}
    groups, others = (np.array([numbers[r] for r in x.roots]) for x in (waiting, block))
    links = []
    for i, key in enumerate(waiting.keys):
        size = waiting.sizes[i]
        fits = (others != groups[i]) & (100 * np.minimum(block.sizes, size) >= percent * np.maximum(block.sizes, size))
        # Two waiting classes meet twice in a bucket, and similar ones in many buckets: once is enough.
        fits &= ~(block.waits & np.array([k < key for k in block.keys]))
        near = np.flatnonzero(fits)
        near = near[(block.sketches[near] == waiting.sketches[i]).sum(axis=1) >= least]
        near = near[waiting.bands[i][(block.bands[near] == waiting.bands[i]).argmax(axis=1)] == bucket]
        if not len(near):
            continue
        for j in near[similar_to(waiting.sets[i], [block.sets[j] for j in near], percent)]:
            if (old := others[j]) != (new := groups[i]):
                links.append((key, block.keys[j]))
                groups[groups == old], others[others == old] = new, new
    return links


def links_in_blocks(named: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the groups of each bucket: too few to expand a group into its pairs, enough to connect it."""

    def compared(batches):
        for batch in batches:
            links = []
            for bucket, one, other in zip(*batch.columns):
                links += block_links(bucket.as_py(), Block.of(one.values), Block.of(other.values), percent)
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.binary()) for i in (0, 1)], ["a", "b"])

    shares = F.ceil(F.col("size") / BLOCK)
    waits = (F.col("root") != F.col("largest")).alias("waits")
    whole = classes.select("set_key", "bands", "sketch").join(sets.dropDuplicates(["set_key"]), "set_key")
    placed = named.join(whole, "set_key").select(
        "bucket", waits, shares.alias("shares"), F.pmod(F.xxhash64("set_key"), shares).alias("share"),
        F.struct("set_key", "n_shingles", "root", waits, "bands", "sketch", "elements").alias("item"),
    )
    placed = stored(placed, "blocks")
    blocks = placed.groupBy("bucket", "share").agg(F.collect_list("item").alias("block"))
    waiting = placed.where("waits").groupBy("bucket", "shares", "share").agg(F.collect_list("item").alias("waiting"))
    # Each block of waiting classes goes to every share of its bucket, so a large bucket is compared by many tasks.
    waiting = waiting.select("bucket", "waiting", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    return waiting.join(blocks, ["bucket", "share"]).select("bucket", "waiting", "block").mapInArrow(compared, "a binary, b binary")


def linked_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame | None:
    """(node, root) of the classes (set_key, first_id, n_shingles, bands, sketch) that are similar to another; None if none is."""
    members = classes.select(F.explode("bands").alias("bucket"), "set_key", "n_shingles")
    shared = members.groupBy("bucket").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low != high")
    members = stored(members.join(shared.select("bucket"), "bucket"), "buckets")
    if members.isEmpty():
        return None
    ids = classes.join(members.select("set_key").distinct(), "set_key").select(F.col("first_id").alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.join(ids, "doc_id", "left_semi"), size), "shingle-sets")
    roots = None
    for leaders in (*LEADERS, None):
        # The first pass compares both classes of a bucket that holds no more.
        members = unsettled(members.select("bucket", "set_key", "n_shingles"), roots, 2 if leaders == LEADERS[0] else 3)
        if members.isEmpty():
            break
        links = similar_pairs(leader_pairs(members, leaders, percent), sets, percent) if leaders else links_in_blocks(members, classes, sets, percent)
        if roots is not None:
            links = links.unionByName(roots.toDF("a", "b"))
        links = stored(links, "links")
        roots = None if links.isEmpty() else connected(links)
    return roots


def near_duplicate_groups(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's `n_shingles`, `component_id` (smallest id of its group) and whether it is `kept`."""
    signed = stored(signatures(docs, size), "signatures")
    classes = stored(
        signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        ),
        "set-classes",
    )
    firsts = classes.select("set_key", "first_id")
    roots = linked_classes(docs, classes, size, percent)
    if roots is not None:
        named = firsts.join(roots, firsts.set_key == roots.node, "left").select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
        lowest = named.groupBy("root").agg(F.min("first_id").alias("lowest"))
        firsts = named.join(lowest, "root").select("set_key", F.col("lowest").alias("first_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id"))
    return signed.join(firsts, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(table(spark, source_dir, "documents").select("doc_id", "text"), size=3, percent=85)
