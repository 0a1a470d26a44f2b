import hashlib
from collections import Counter

from huddle.llm.line_dedup import changed_index, deduplicated, document_lines, line_dedup_report, repeated_keys

SCHEMA = "doc_id long, text string, n_lines string, source string"


def key(line):
    line = line.strip(" \t\n\x0b\x0c\r").encode()
    return line.lower()


def expected(rows, min_documents):
    """Kept text and counts of each row, by counting every line's documents in a dictionary."""
    found = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < min_documents]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


ROWS = [(i, f"Read more\nown line {i}\n\n  READ MORE \r\nÉTÉ") for i in range(12)] + [
    (20, None), (21, ""), (22, "read more"), (22, "read more"), (None, "ete\nread more\nown"), (23, "été\n" * 3), (24, "x\n" * 5000)]


def test_matches_brute_force_on_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "mine", "s") for r in ROWS], SCHEMA)
    got = deduplicated(spark, docs, 10)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped", "source"]
    rows = sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()], key=repr)
    assert rows == expected(ROWS, 10)


def test_empty_table(spark):
    assert deduplicated(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_removed_documents_restore_the_index(spark):
    docs = spark.createDataFrame([(*r, "", "") for r in ROWS], SCHEMA)
    first, more = document_lines(docs.where("doc_id < 9")), document_lines(docs.where("doc_id >= 9"))
    before = changed_index(spark, None, added=first)
    both = changed_index(spark, before, added=more)
    after = changed_index(spark, both, removed=more)
    keys = document_lines(docs).select("key").distinct()
    answers = [sorted(bytes(r.key) for r in repeated_keys(i, keys).collect()) for i in (before, both, after)]
    assert answers[0] == answers[2] == [] and len(answers[1]) == 2
    assert sorted(map(tuple, before.counts.collect())) == sorted(map(tuple, after.counts.collect()))


def test_report_over_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(rows, 10)]
    got = sorted(map(tuple, line_dedup_report(spark, sf001).collect()), key=repr)
    assert got == want and sum(r[2] for r in got) > 0
