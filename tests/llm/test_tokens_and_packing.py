import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from huddle.llm.packing import non_negative_solution, packed_pieces, packing_report, plan_for, with_offsets
from huddle.llm.token_files import packed_ranks, read_token_files, token_file_report, unpacked_ranks, write_token_files
from huddle.llm.tokens import TextIds, tokenised, tokenizer_path

TEXTS = [None, "", " \n", "Don't stop... <|endoftext|> ÉTÉ été é ΣΑΣ", "a\x1cb c 12,5%", "x" * 5000, "word " * 3000, "Same text."] + ["Same text."] * 9
SCHEMA = "doc_id long, text string, ids string, start int"


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_librarys_on_whole_texts(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encode = TextIds(open(path, encoding="utf-8").read())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encode.texts(pa.array(TEXTS), b"\1\0\0\0").to_pylist()]
    assert got == ids_of(path, TEXTS)


def test_coding_round_trip():
    rng = np.random.default_rng(2)
    for many in (0, 1, 5, 4000):
        ranks = (2 ** rng.uniform(0, 32, many)).astype(np.uint32)
        control, data = packed_ranks(ranks)
        assert (unpacked_ranks(control, data, many) == ranks).all() and len(control) == -(-many // 4)


def test_token_files_round_trip_on_odd_rows(spark, tmp_path):
    rows = [(None, "no id", "", 1), (7, "twice", "", 1), (7, "twice", "", 1)] + [(100 - i, t, "", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    write_token_files(tokenised(docs, tokenizer_path()), str(tmp_path / "full"))
    want, start = [], 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for (doc_id, *_), ids in zip(ordered, ids_of(tokenizer_path(), [r[1] for r in ordered])):
        want.append((doc_id, start, ids))
        start += len(ids)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, str(tmp_path / "full")).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    write_token_files(tokenised(docs.limit(0), tokenizer_path()), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def check_packing(rows, ids, size=2048):
    """Every id lies in one piece, sequences have no gaps, and little is padded."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(ids)
    for doc_id, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids[doc_id])
            assert r.ids_crc32 == crc(ids[doc_id][at:at + r.length])
            at += r.length
        assert at == len(ids[doc_id])
    used = []
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
        used.append(at)
    return 1 - sum(used) / (size * len(used))


def test_packing_odd_rows(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    pieces = with_offsets(packed_pieces(tokenised(docs, tokenizer_path())).withColumn("ids_crc32", F.crc32("ids")))
    check_packing(pieces.collect(), dict(enumerate(ids_of(tokenizer_path(), TEXTS))))
    assert with_offsets(packed_pieces(tokenised(docs.limit(0), tokenizer_path()))).count() == 0


def test_least_squares_uses_up_all_counts():
    rng = np.random.default_rng(3)
    matrix = rng.integers(0, 3, (12, 60)).astype(float)
    target = matrix @ np.maximum(rng.normal(size=60), 0) * 10
    x = non_negative_solution(matrix, target)
    assert x.min() >= 0 and np.abs(matrix @ x - target).max() < 1e-3
    counts = rng.integers(0, 200, 2048)
    counts[0], counts[700] = 0, 20_000
    plan = plan_for(counts)
    tokens = int((counts * np.arange(2048)).sum())
    assert tokens / (2048 * plan.sequences) > 0.99


def test_reports_over_whole_table(spark, sf001):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    ids = dict(zip([d for d, _ in docs], ids_of(tokenizer_path(), [t for _, t in docs])))
    want, start = [], 0
    for doc_id, own in ids.items():
        want.append((doc_id, start, len(own), crc(own)))
        start += len(own)
    assert sorted(map(tuple, token_file_report(spark, sf001).collect())) == want
    assert check_packing(packing_report(spark, sf001).collect(), ids) < 0.01
