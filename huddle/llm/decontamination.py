"""Finds benchmark passages in training documents through a positional inverted index.

The index is a stored table. Each row is a segment: a run of whole documents
with the sorted word positions (postings) of every term in it. Segments are
built and searched independently, so both steps run in parallel without a
shuffle, and a segment's size, not the corpus, bounds a task's memory.

A search takes each window of an item's words, starts from the postings of the
window's rarest term in the segment, moves them back by the term's place in
the window, and keeps the starts that the other terms' postings confirm, in
order of rarity. With a slack, a term may stand up to that many words off its
place, which finds reordered and lightly edited passages too.

Words are runs of letters, digits and non-ASCII characters, in lower case (A-Z
only). Null and empty texts have no words and match nothing. Items with fewer
words than a window are one window. Repeated items and documents each count.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored, table, text_bytes

WINDOW = 10
SEGMENT_WORDS = 1_000_000
# Items are searched in blocks of about this many bytes, each sent to all tasks.
BLOCK_BYTES = 8_000_000
# Starting positions looked at together in one segment.
STARTS_AT_ONCE = 2_000_000

_WORD_BYTES = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class _Numbers(dict):
    """Numbers terms in the order in which they are first seen."""

    def __missing__(self, term):
        self[term] = number = len(self)
        return number


def positional_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Segments of (doc_id, text): documents with their word counts, terms, and postings by term.

    `first_row` numbers a segment's documents over the whole index. A document
    of any length lies whole in one segment.
    """

    def segment(first_row, ids, counts, found, numbers):
        terms = np.concatenate(found) if found else np.zeros(0, np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([first_row], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids)),
                pa.array([np.array(counts, np.int32).tobytes()], pa.binary()),
                pa.array([b" ".join(numbers)], pa.binary()),
                pa.array([np.bincount(terms, minlength=len(numbers)).astype(np.int32).tobytes()], pa.binary()),
                pa.array([np.argsort(terms, kind="stable").astype(np.int32).tobytes()], pa.binary()),
            ],
            ["first_row", "doc_ids", "n_words", "terms", "n_postings", "postings"],
        )

    def segments(batches):
        row = TaskContext.get().partitionId() << 40
        first, ids, counts, found, numbers, size = row, [], [], [], _Numbers(), 0
        for batch in batches:
            start = 0
            for at, text in enumerate(text_bytes(batch.column(1))):
                terms = words(text)
                found.append(np.fromiter(map(numbers.__getitem__, terms), np.int32, len(terms)))
                counts.append(len(terms))
                size += len(terms)
                row += 1
                if size >= segment_words:
                    yield segment(first, [*ids, batch.column(0)[start:at + 1]], counts, found, numbers)
                    first, ids, counts, found, numbers, size, start = row, [], [], [], _Numbers(), 0, at + 1
            ids.append(batch.column(0)[start:])
        if counts:
            yield segment(first, ids, counts, found, numbers)

    return docs.select("doc_id", "text").mapInArrow(
        segments,
        f"first_row long, doc_ids array<{column_type(docs, 'doc_id')}>, n_words binary, terms binary, n_postings binary, postings binary",
    )


def item_windows(items: list[tuple], window: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary of the items, their windows as vocabulary numbers, window lengths, and each window's item."""
    vocabulary, rows, lengths, owners = _Numbers(), [], [], []
    for at, (_, text) in enumerate(items):
        terms = [vocabulary[w] for w in words(text or b"")]
        size = min(window, len(terms))
        for start in range(len(terms) - size + 1 if terms else 0):
            rows.append(terms[start:start + size] + [0] * (window - size))
            lengths.append(size)
            owners.append(at)
    return list(vocabulary), np.array(rows, np.int64).reshape(-1, window), np.array(lengths, np.int64), np.array(owners, np.int64)


def find_windows(segment_terms, sizes, postings, vocabulary, rows, lengths, slack):
    """Window, first position and stop of every occurrence in one segment, from each window's rarest term on."""
    number = {term: n for n, term in enumerate(segment_terms)}
    here = np.array([number.get(term, -1) for term in vocabulary], np.int64)
    inside = np.arange(rows.shape[1]) < lengths[:, None]
    terms = here[rows]
    possible = np.flatnonzero(((terms >= 0) | ~inside).all(axis=1))
    terms, inside, lengths = terms[possible], inside[possible], lengths[possible]
    by_rarity = np.argsort(np.where(inside, sizes[terms], np.iinfo(np.int64).max), axis=1, kind="stable")
    ends = np.cumsum(sizes)
    # Postings of all terms as one sorted list: term in the high bits, position in the low ones.
    keys = np.repeat(np.arange(len(sizes), dtype=np.int64) << 32, sizes) + postings
    each = np.arange(len(possible))
    rarest = terms[each, by_rarity[:, 0]] if len(possible) else np.zeros(0, np.int64)
    reach = np.cumsum(sizes[rarest])
    found = [np.zeros((3, 0), np.int64)]
    begin = 0
    while begin < len(possible):
        stop = max(begin + 1, int(np.searchsorted(reach, (reach[begin - 1] if begin else 0) + STARTS_AT_ONCE, "right")))
        part = each[begin:stop]
        many = sizes[rarest[part]]
        which = np.repeat(part, many)
        within = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
        first = postings[(ends - sizes)[rarest[which]] + within]
        last, starts = first, first - by_rarity[which, 0]
        for turn in range(1, rows.shape[1]):
            place = by_rarity[which, turn]
            wanted = (terms[which, place] << 32) + starts + place
            near = keys[np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)]
            over = turn >= lengths[which]
            fits = (np.abs(near - wanted) <= slack) | over
            near = np.where(over, first, near & 0xFFFFFFFF)
            first, last = np.minimum(first, near)[fits], np.maximum(last, near)[fits]
            which, starts = which[fits], starts[fits]
        found.append(np.stack([possible[which], first, last + 1]))
        begin = stop
    return np.concatenate(found, axis=1)


def passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where the items (item_id, text) occur in the indexed documents.

    One row for each document and item with an occurring window: `row` and
    `doc_id` of the document, `item_id`, and `spans` of word positions (`start`,
    `stop` exclusive), overlapping windows merged.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kinds = column_type(index, "doc_ids")[6:-1], column_type(items, "item_id")
    schema = f"row long, doc_id {kinds[0]}, item_id {kinds[1]}, spans array<struct<start: int, stop: int>>"
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        part = _search(index, [tuple(r) for r in mine.collect()], window, slack, schema)
        found = part if found is None else found.unionByName(part)
    return found


def _search(index: DataFrame, items: list[tuple], window: int, slack: int, schema: str) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        vocabulary, rows, lengths, owners = item_windows(sent.value, window)
        item_ids = pa.array([i for i, _ in sent.value])
        for batch in batches:
            for segment in range(batch.num_rows):
                first, ids, *packed = (batch.column(c)[segment] for c in range(6))
                n_words, terms, sizes, postings = (x.as_py() for x in packed)
                n_words, sizes, postings = (np.frombuffer(x, np.int32).astype(np.int64) for x in (n_words, sizes, postings))
                if not len(postings) or not len(rows):
                    continue
                which, starts, stops = find_windows(terms.split(b" "), sizes, postings, vocabulary, rows, lengths, slack)
                doc_stops = np.cumsum(n_words)
                doc = np.searchsorted(doc_stops, starts, "right")
                whole = stops <= doc_stops[doc]  # not from one document into the next
                doc, item, starts, stops = doc[whole], owners[which[whole]], starts[whole], stops[whole]
                if not len(doc):
                    continue
                order = np.lexsort((starts, item, doc))
                doc, item, starts, stops = doc[order], item[order], starts[order], stops[order]
                pair = np.concatenate([[True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])])
                reached = np.maximum.accumulate((np.cumsum(pair) << 32) + stops) & 0xFFFFFFFF
                opens = pair | np.concatenate([[True], starts[1:] > reached[:-1]])
                base = (doc_stops - n_words)[doc]
                closes = np.concatenate([opens[1:], [True]])
                spans = pa.StructArray.from_arrays(
                    [pa.array((starts - base)[opens], pa.int32()), pa.array((reached - base)[closes], pa.int32())], ["start", "stop"]
                )
                bounds = np.concatenate([np.cumsum(opens)[pair] - 1, [opens.sum()]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.as_py() + doc[pair]), ids.values.take(pa.array(doc[pair])), item_ids.take(pa.array(item[pair])),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
                    ["row", "doc_id", "item_id", "spans"],
                )

    return index.mapInArrow(search, schema)


def indexed_documents(index: DataFrame) -> DataFrame:
    """(row, doc_id, n_words) of every document in the index."""

    def documents(batches):
        for batch in batches:
            for first, ids, counts in zip(*(batch.column(c) for c in range(3))):
                counts = np.frombuffer(counts.as_py(), np.int32).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.as_py() + np.arange(len(counts))), ids.values, pa.array(counts)], ["row", "doc_id", "n_words"]
                )

    return index.select("first_row", "doc_ids", "n_words").mapInArrow(
        documents, f"row long, doc_id {column_type(index, 'doc_ids')[6:-1]}, n_words long"
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """For every document the number of words in item passages and the items found.

    Columns: `doc_id`, `n_words`, `n_hit` (words inside any occurrence),
    `item_ids` (sorted as strings), `contaminated`.
    """
    index = stored(positional_index(docs), "positional-index")
    covered = F.expr(
        "aggregate(array_sort(flatten(collect_list(spans))), struct(0L AS n, 0 AS stop),"
        " (done, span) -> struct(done.n + greatest(0, span.stop - greatest(span.start, done.stop)) AS n,"
        " greatest(span.stop, done.stop) AS stop), done -> done.n)"
    )
    hits = passages(index, items, window, slack).groupBy("row").agg(
        covered.alias("hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return indexed_documents(index).join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("item_ids"), (n_hit > 0).alias("contaminated"),
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word, with a digest of the items."""
    found = contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
