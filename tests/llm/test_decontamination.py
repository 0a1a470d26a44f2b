import hashlib
import re

from huddle.llm import decontamination
from huddle.llm.decontamination import contamination, contamination_report, passages, positional_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(docs, items, window=10):
    """Compare every window of every item with every place of every document."""
    windows = {}
    for item_id, text in items:
        w = word_list(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = word_list(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        out.append((doc_id, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=repr)


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, PASSAGE), (2, "Äpfel, Birnen"), (10, PASSAGE), (3, None), (4, "!?"), (None, "zebra")]
DOCS = [(1, f"Start {PASSAGE.upper()}; end"), (2, "one two three four five six seven eight nine ten"), (3, PASSAGE[:-13]),
        (4, None), (5, ""), (6, "Äpfel... birnen? one äpfel birnen"), (7, "äpfel"), (8, "birnen " + PASSAGE.replace(" ", "-") * 2),
        (8, PASSAGE), (9, "zebra " * 3000), (None, PASSAGE)]


def check(spark):
    docs = spark.createDataFrame([(*d, 5) for d in DOCS], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(*i, 5) for i in ITEMS], "item_id long, text string, doc_id int")
    got = contamination(docs, items).collect()
    want = [(*r[:3], ["null" if x == "None" else x for x in r[3]], r[4]) for r in expected(DOCS, ITEMS)]
    return sorted(map(tuple, got), key=repr), [(*r[:3], [x for x in r[3] if x != "null"], r[4]) for r in want]


def test_matches_brute_force_on_odd_rows(spark):
    got, want = check(spark)
    assert got == want


def test_blocks_and_small_segments_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    monkeypatch.setattr(decontamination, "STARTS_AT_ONCE", 3)
    got, want = check(spark)
    assert got == want


def test_slack_finds_moved_words(spark):
    docs = spark.createDataFrame([(1, "one two THREE extra four five"), (2, "two one three four five"), (3, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four five")], "item_id long, text string")
    index = positional_index(docs, segment_words=4)
    assert passages(index, items).count() == 0
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in passages(index, items, slack=2).collect()}
    assert found == {1: [(0, 6)], 2: [(0, 5)]}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_report_over_whole_tables(spark, sf001):
    docs, items = ([tuple(r)[:2] for r in spark.read.parquet(f"{sf001}/{t}.parquet").collect()] for t in ("documents", "benchmark"))
    want = [(i, n, h, len(f), hashlib.sha256(",".join(f).encode()).hexdigest(), c) for i, n, h, f, c in expected(docs, items)]
    got = sorted(map(tuple, contamination_report(spark, sf001).collect()), key=repr)
    assert got == want and any(r[5] for r in got)
