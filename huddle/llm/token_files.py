"""Token files: documents as frequency-ranked ids in a byte-aligned variable-length coding.

A folder of token files has three tables:

* `vocabulary` (rank, id): ids by falling frequency, so frequent ids get small ranks.
* `blocks`: runs of documents in ascending order of doc_id. Each rank takes one
  to four bytes in `data`; its length stands in two bits of `control`, four
  ranks to a byte. Separate control bytes let a reader find all lengths with
  one table lookup and decode a block without a loop over its tokens.
* `parts` (part, start): the tokens before each part of the blocks.

Documents with a null id come first; those with equal ids follow each other in
any order, which the files then fix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored, table
from huddle.llm.tokens import id_width, tokenised, tokenizer_path
from huddle.session import fresh_root

BLOCK_TOKENS = 500_000
# For each control byte the lengths of its four ranks.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def packed_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks below 2^32."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.int64) + (ranks > 0xFFFFFF)
    codes = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
    used = np.arange(4) < lengths[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked_ranks(control: bytes, data: bytes, many: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:many]
    out = np.zeros((many, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def ranked_ids(ids: DataFrame, width: int = 4) -> DataFrame:
    """(rank, id) of all ids in use, the most frequent first. One row for each id of the vocabulary."""

    def counted(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                new = np.bincount(np.frombuffer(b"".join(batch.column(0)[start:start + 100].to_pylist()), f"<u{width}"))
                if len(new) > len(counts):
                    counts, new = new, counts
                counts[:len(new)] += new
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    totals = ids.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return totals.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")


def write_token_files(ids: DataFrame, path: str, width: int = 4) -> None:
    """Write (doc_id, ids) as token files into a new folder; `width` is the bytes that each given id takes."""
    spark = ids.sparkSession
    ranked_ids(ids, width).write.parquet(f"{path}/vocabulary")
    vocabulary = np.array([r.id for r in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], np.int64)
    ranks = np.zeros(int(vocabulary.max(initial=0)) + 1, np.uint32)
    ranks[vocabulary] = np.arange(len(vocabulary))
    sent = spark.sparkContext.broadcast(ranks)

    def blocks(batches):
        part, start, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block():
            control, data = packed_ranks(sent.value[np.frombuffer(b"".join(texts), f"<u{width}")])
            counts = pa.array([len(t) // width for t in texts], pa.int64())
            whole = pa.array([0, len(texts)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.ListArray.from_arrays(whole, pa.concat_arrays(ids)),
                 pa.ListArray.from_arrays(whole, counts), pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                ["part", "first", "doc_ids", "n_tokens", "control", "data"],
            )

        for batch in batches:
            for at, text in enumerate(batch.column(1).to_pylist()):
                ids.append(batch.column(0)[at:at + 1])
                texts.append(text)
                size += len(text) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, ids, texts, size = start + size, [], [], 0
        if texts:
            yield block()

    kind = column_type(ids, "doc_id")
    ordered = ids.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"part int, first long, doc_ids array<{kind}>, n_tokens array<long>, control binary, data binary"
    ordered.mapInArrow(blocks, schema).write.parquet(f"{path}/blocks")
    sizes = spark.read.schema(schema).parquet(f"{path}/blocks").groupBy("part").agg(
        F.max(F.col("first") + F.expr("aggregate(n_tokens, 0L, (a, x) -> a + x)")).alias("size")
    )
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", before.alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; `start` counts the ids of all documents before it."""
    vocabulary = np.array([r.id for r in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], "<u4")
    sent = spark.sparkContext.broadcast(vocabulary)
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")

    def documents(batches):
        for batch in batches:
            for start, ids, counts, control, data in zip(*batch.columns):
                counts = counts.values.to_numpy()
                stops = np.cumsum(counts)
                decoded = sent.value[unpacked_ranks(control.as_py(), data.as_py(), int(stops[-1]))]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + stops - counts),
                     pa.array([decoded[a:b].tobytes() for a, b in zip(stops - counts, stops)], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    blocks = blocks.select((F.col("start") + F.col("first")).alias("start"), "doc_ids", "n_tokens", "control", "data")
    return blocks.mapInArrow(documents, f"doc_id {column_type(blocks, 'doc_ids')[6:-1]}, start long, ids binary")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    docs = table(spark, source_dir, "documents")
    path, width = fresh_root(spark, "token-files"), id_width(tokenizer_path())
    write_token_files(stored(tokenised(docs, tokenizer_path(), width=width), "token-ids", "zstd"), path, width)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
